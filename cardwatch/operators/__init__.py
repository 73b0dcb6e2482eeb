"""Row-level operators: decode, score, alert, encode, load, inject, submissions."""
