"""Structured Streaming jobs: the stream forms of the compact-feature export
and of motor and press diagnosis."""
