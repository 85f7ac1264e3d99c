"""Log decoding against a brute-force decoder written here in plain Python."""

import json
import os

import pytest
from pyspark.sql import functions as F

from chainlake.functions.abicodec import log_arguments
from chainlake.plans import abis, bridge_extract, chain


def _word(data: str, i: int) -> str:
    return data[2 + 64 * i: 2 + 64 * (i + 1)]


def brute_decode(log: dict, event: dict):
    topics, data = log["topics"], log["data"]
    if len(topics) != event["indexed_count"] + 1:
        return None
    if data is None or not data.startswith("0x") or (len(data) - 2) % 64:
        return None
    words = (len(data) - 2) // 64
    out, t, h = {}, 1, 0
    for name, kind, indexed in zip(event["input_names"], event["input_types"], event["input_indexed"]):
        if indexed:
            raw = topics[t][2:]
            t += 1
        else:
            if h >= words:
                return None
            raw = _word(data, h)
            h += 1
        if kind == "uint256[]" and not indexed:
            start = int(raw, 16) // 32
            if start >= words:
                return None
            n = int(_word(data, start), 16)
            if start + n + 1 > words:
                return None
            out[name] = json.dumps([str(int(_word(data, start + 1 + k), 16)) for k in range(n)],
                                   separators=(",", ":"))
        elif kind == "address":
            out[name] = "0x" + raw[-40:].lower()
        elif kind.startswith("uint"):
            out[name] = str(int(raw, 16))
        elif kind == "bool":
            out[name] = "true" if int(raw, 16) else "false"
        else:
            out[name] = "0x" + raw
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decoded_logs_match_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    logs, decoded, contract_abis = abis.decoded_from_tables(spark, root)
    events = {(r["contract_address"], r["topic_0"]): r.asDict()
              for r in abis.dim_event_abis(contract_abis).collect()}
    want = {}
    for log in logs.collect():
        ev = events.get(((log["contract_address"] or "").lower(), log["topic_0"]))
        if ev is None:
            continue
        d = brute_decode(log.asDict(), ev)
        if d is not None:
            want[(log["tx_hash"], log["event_index"])] = (ev["event_name"], d)
    got = {(r["tx_hash"], r["event_index"]): (r["event_name"], dict(r["decoded"]))
           for r in decoded.collect()}
    assert got == want


def test_unnamed_and_repeated_arguments_go_by_position(spark):
    rows = [(["a", "b"],), (["", ""],), ([None, "a", "a"],), ([],)]
    names = spark.createDataFrame(rows, "names array<string>").select(abis.argument_names(F.col("names")).alias("n"))
    assert [r["n"] for r in names.collect()] == [["a", "b"], ["0", "1"], ["0", "a", "2"], []]


def test_bridge_events_come_from_the_latest_valid_delivery(spark, tmp_path):
    """Receipts and addresses are made up for the test, and one delivery is cut off on purpose."""
    def number(value):
        return f"{value % (1 << 256):064x}"

    def text(value):
        return number(len(value.encode())) + value.encode().hex().ljust(-(-len(value.encode()) // 32) * 64, "0")

    inputs = [("sender", "address", True), ("token", "address", True), ("window", "uint64[2]", False), ("fee", "int256", False),
              ("destinationChainId", "uint256", False), ("destinationChain", "string", False),
              ("destinationAddress", "string", False), ("amount", "uint256", False), ("payload", "bytes", False)]
    abi = json.dumps([{"type": "event", "name": "TokenSent", "topic0": "0xaa",
                       "inputs": [dict(zip(("name", "type", "indexed"), i)) for i in inputs]}])

    def receipt(amount):
        head = [7, 8, -48, 10, 256, 320, amount, 416]
        data = "0x" + "".join(map(number, head)) + text("Ærø") + text("0x" + "5" * 40) + text("\x01\x02")
        log = {"topics": ["0xaa", "0x" + number(1), "0x" + number(2)], "data": data}
        return json.dumps({"transactionHash": "0xt", "blockTimestamp": "0x10", "from": "0xf", "to": "0xb", "input": "0x1234567890",
                           "status": "0x1", "logs": [{"logIndex": "0x3", "address": "0xB", **log}, {"logIndex": "0x4", "address": "0xc", **log}]})

    rows = [(1, receipt(5), 100), (2, receipt(6), 200), (3, receipt(7)[:-9], 300)]
    stamp = F.timestamp_seconds("_inserted_timestamp").alias("_inserted_timestamp")
    raw = spark.createDataFrame(rows, "block_number long, data string, _inserted_timestamp long").select("block_number", "data", stamp)
    known = spark.createDataFrame([("0xb", abi, "fetched", 1)], "contract_address string, abi string, abi_source string, _inserted_timestamp long")
    raw.write.parquet(f"{tmp_path}/raw_bridge_receipts.parquet")
    known.select("contract_address", "abi", "abi_source", stamp).write.parquet(f"{tmp_path}/bridge_abis.parquet")
    (row,) = bridge_extract.run_bridge_events(spark, str(tmp_path)).withColumn("arrival", F.unix_timestamp("inserted_timestamp")).collect()
    assert (row["block_number"], row["arrival"], row["_log_id"], row["amount_unadj"]) == (2, 200, "0xt-3", 6.0)
    assert (row["sender"], row["token_address"]) == ("0x" + number(1)[-40:], "0x" + number(2)[-40:])
    assert (row["destination_chain_id"], row["destination_chain"], row["receiver"]) == ("10", "Ærø", "0x" + "5" * 40)
    logs = chain.bridge_logs(chain.bridge_transactions(raw))
    (row,) = abis.ez_decoded_event_logs(logs, abis.event_inputs(known)).collect()
    assert [row["decoded"][name] for name in ("window", "fee", "payload")] == ['["7","8"]', "-48", "0x0102"]


def encode(kind, value):
    """(is the value moved to the tail, its encoding) in standard ABI encoding."""
    if isinstance(kind, list):  # a tuple, or a fixed array
        parts = [encode(k, v) for k, v in zip(kind, value)]
        room = sum(32 if moved else len(code) for moved, code in parts)
        head, tail = b"", b""
        for moved, code in parts:
            head += (room + len(tail)).to_bytes(32) if moved else code
            tail += code if moved else b""
        return any(moved for moved, _ in parts), head + tail
    if isinstance(kind, tuple):  # an array of any length
        return True, len(value).to_bytes(32) + encode([kind[0]] * len(value), value)[1]
    if kind in ("string", "bytes"):
        raw = value.encode() if kind == "string" else bytes.fromhex(value[2:])
        return True, len(raw).to_bytes(32) + raw.ljust(-(-len(raw) // 32) * 32, b"\0")
    return False, (int(value, 16) if value.startswith("0x") else int(value)).to_bytes(32, signed=value.startswith("-"))


def test_arrays_and_tuples_of_any_depth():
    """Arguments are encoded above and must come back; the values are made up."""
    address, text = "0x" + "ab" * 20, 'say "hi" \\ Ærø \n'
    pair = [{"type": "address"}, {"type": "string[]"}]
    cases = [
        ("address[]", None, ("address",), [address, "0x" + "0" * 40]), ("uint8[]", None, ("uint8",), ["5", "6"]), ("string[]", None, ("string",), [text, ""]),
        ("int64[2][]", None, (["int64"] * 2,), [["-1", "2"], ["3", "-4"]]), ("string[2]", None, ["string"] * 2, ["a", text]),
        ("tuple", pair, ["address", ("string",)], [address, ["x", text]]),
        ("tuple[]", pair, (["address", ("string",)],), [[address, []], [address, ["y"]]]),
        ("bytes", None, "bytes", "0x0102ff"), ("uint256", None, "uint256", str(2**256 - 1)), ("string", None, "string", text),
    ]
    inputs = json.dumps([{"type": name, "indexed": False} | ({"components": json.dumps(parts)} if parts else {}) for name, parts, *_ in cases])
    data = encode([kind for *_, kind, _ in cases], [value for *_, value in cases])[1].hex()
    wanted = [value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":")) for *_, value in cases]
    assert log_arguments(inputs, ["0x01"], "0x" + data) == wanted
    assert log_arguments(inputs, ["0x01"], "0x" + data[:-64]) is None
    indexed = json.dumps([{"type": "string", "indexed": True}, {"type": "bytes4", "indexed": True}, {"type": "bool", "indexed": True}])
    topics = ["0x01", "0x" + "AB" * 32, "0x" + "01" * 4 + "00" * 28, "0x" + "0" * 63 + "1"]
    assert log_arguments(indexed, topics, "0x") == ["0x" + "ab" * 32, "0x01010101", "true"]


def test_data_that_points_to_itself_ends():
    inputs = json.dumps([{"type": "uint8" + "[]" * 12, "indexed": False}])
    words = [32] * 80  # every place is also a length, and leads on to the next
    assert log_arguments(inputs, ["0x01"], "0x" + "".join(f"{w:064x}" for w in words)) is None


def test_arguments_agree_with_decoded_maps(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = abis.run_decoded_log_arguments(spark, root).collect()
    _, decoded, _ = abis.decoded_from_tables(spark, root)
    maps = {(r["tx_hash"], r["event_index"]): r["decoded"] for r in decoded.collect()}
    own = [r for r in rows if (r["tx_hash"], r["event_index"]) in maps]
    assert len(own) == sum(map(len, maps.values())) < len(rows)
    assert all(maps[r["tx_hash"], r["event_index"]][r["arg_name"]] == r["value"] for r in own if r["arg_name"])
