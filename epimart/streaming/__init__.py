"""Structured Streaming jobs that update warehouse tables as reports arrive.

Reports can arrive years late and must still be counted, so no job uses a watermark. Each job
restarts without losing or duplicating input, and results do not depend on micro-batch boundaries.
"""
