"""Run parameters of the bridge-activity jobs."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

# Platform-version pairs whose own destination id and name are trusted, so the
# chain dimension is not consulted for them.
TRUSTED_PAIRS = ("layerzero-v2", "stargate-v2")


@dataclass(frozen=True)
class BridgeConfig:
    """Parameters of one load of the silver bridge table.

    ``now`` and ``run_id`` are always passed in, so a rerun with the same
    values writes the same rows.
    """

    now: datetime
    run_id: str
    home_chain: str = "kestrel"
    lookback: timedelta = timedelta(hours=4)
    heal_horizon: timedelta = timedelta(days=14)
    reverify_horizon: timedelta = timedelta(days=10)
    trusted: tuple[str, ...] = TRUSTED_PAIRS
    # Platforms whose feed names a token's symbol where the contract index has none.
    own_symbols: tuple[str, ...] = ("axelar",)
    usd_cap: float = 1e15
    replay_feeds: tuple[str, ...] = field(default_factory=tuple)
    # False restores the literal row-selection of the original SQL model, in
    # which a late row or a re-verified token drops the other rows of its block.
    complete_groups: bool = True
    # Dimensions at most this many rows are broadcast; larger ones are joined
    # by shuffle with adaptive skew splitting.
    broadcast_row_limit: int = 1_000_000

    def with_(self, **changes) -> "BridgeConfig":
        return replace(self, **changes)


def default_run_id(now: datetime) -> str:
    """Deterministic run id for a given clock: ``run-YYYYmmddTHHMMSSZ``."""
    return "run-" + now.strftime("%Y%m%dT%H%M%SZ")
