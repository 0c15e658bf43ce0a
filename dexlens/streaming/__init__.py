"""Structured Streaming jobs: the enriched table, first trades, sandwich alerts, minute volume and prices.

Trades and swaps are grouped into five-minute event-time windows behind a
five-minute watermark on each input, so a window (and every slot in it) is
processed whole, once both inputs have passed it. Closed windows are handed to
the batch operators in ``foreachBatch``; every write skips keys already stored,
so a replayed micro-batch or a restart from the checkpoint writes nothing twice.

A bounded run (``availableNow``) ends with windows the watermark has not passed.
``drain`` processes exactly those windows with the same handler, which is what
a backfill wants; rows of windows already processed stay dropped.
"""
