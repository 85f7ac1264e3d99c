"""Landed raw JSON payloads: validity, latest delivery per key, quarantine.

Payloads are JSON text with quantities as hex strings.  A delivery counts
when its payload parses as a JSON object; the others are set aside with
where they came from, so they can be fetched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from chainlake.ddl import parse_type

from chainlake.operators.dedup import latest_per_key

_TX = ("struct<hash:string,transactionIndex:string,from:string,to:string,value:string,"
       "input:string,nonce:string,gas:string,gasPrice:string>")
BLOCK_JSON = parse_type(
    "struct<number:string,hash:string,parentHash:string,timestamp:string,gasUsed:string,"
    f"gasLimit:string,miner:string,baseFeePerGas:string,transactions:array<{_TX}>>")
_LOG = "struct<logIndex:string,address:string,topics:array<string>,data:string>"
RECEIPT_JSON = parse_type(
    "struct<transactionHash:string,transactionIndex:string,from:string,to:string,status:string,"
    f"gasUsed:string,effectiveGasPrice:string,contractAddress:string,logs:array<{_LOG}>>")
BRIDGE_RECEIPT_JSON = parse_type(
    "struct<transactionHash:string,blockTimestamp:string,from:string,to:string,input:string,"
    f"status:string,logs:array<{_LOG}>>")
ABI_JSON = parse_type(
    "array<struct<type:string,name:string,topic0:string,"
    "inputs:array<struct<name:string,type:string,indexed:boolean,components:string>>>>")


def is_json_object(col: Column) -> Column:
    """True when the text parses as a JSON object (NULL or malformed: false)."""
    return F.coalesce(F.json_object_keys(col).isNotNull(), F.lit(False))


def is_json_array(col: Column) -> Column:
    return F.coalesce(F.json_array_length(col).isNotNull(), F.lit(False))


def latest_valid_delivery(raw: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Per key, the latest parseable delivery (ties: greatest payload text, then
    the greater block number, for identical payloads landed under two blocks)."""
    valid = raw.filter(is_json_object(F.col("data"))).withColumn(key_name, key)
    return latest_per_key(valid, [key_name], order=[F.col("_inserted_timestamp")],
                          tiebreak=[F.col("data"), F.col("block_number")])


def unparseable(raw: DataFrame, source: str, payload: str = "data",
                array_payload: bool = False) -> DataFrame:
    """Rows whose payload is NULL or does not parse, in the quarantine shape."""
    ok = is_json_array(F.col(payload)) if array_payload else is_json_object(F.col(payload))
    block = F.col("block_number") if "block_number" in raw.columns else F.lit(None).cast("long")
    contract = (F.col("contract_address") if "contract_address" in raw.columns
                else F.lit(None).cast("string"))
    return raw.filter(~ok).select(
        F.lit(source).alias("source"), block.cast("long").alias("block_number"),
        contract.alias("contract_address"), "_inserted_timestamp",
        F.length(payload).cast("int").alias("payload_chars"))


def read_raw_json(spark, path: str, schema, corrupt_column: str = "_corrupt_record"):
    """Landed JSON lines read with a declared schema; malformed lines keep their
    text in ``corrupt_column`` (other fields NULL) so they can be set aside."""
    from pyspark.sql import types as T
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", corrupt_column).json(path))
