"""Incremental maintenance of the cleaned ledger and its cells from a delivery stream."""

from ledgerlens.streaming.cell_stream import CellStream

__all__ = ["CellStream"]
