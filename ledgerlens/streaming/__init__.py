"""Structured Streaming jobs that keep the current statements, the consensus and the
labelled panel up to date as deliveries arrive."""
