"""Column expressions shared by the jobs, and registered user functions."""
from eventide.functions.time import (epoch_seconds_to_ts, micros_to_ts, local_day,
                                     floor_to)
from eventide.functions.hashing import polynomial_hash_bits

__all__ = [ "epoch_seconds_to_ts", "micros_to_ts",
           "local_day", "floor_to", "polynomial_hash_bits"]
