"""Data quality audits for records that the layers drop, ignore, mismatch or overcount."""
