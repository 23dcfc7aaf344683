"""Reusable DataFrame operators: keep-first deduplication, distributed global
numbering and quantiles, and data-quality counters."""

from tillwise.operators.concurrency import run_concurrently
from tillwise.operators.dedup import keep_first
from tillwise.operators.ranking import exact_percentiles, number_rows, ntile, tile_by_cuts
from tillwise.operators.storage import checkpoint, scratch_path, store

__all__ = ["checkpoint", "exact_percentiles", "keep_first", "ntile", "number_rows", "run_concurrently", "scratch_path", "store", "tile_by_cuts"]
