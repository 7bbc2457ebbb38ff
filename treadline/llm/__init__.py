"""Text preprocessing operators for language model training.

All operators treat null text as empty unless documented otherwise. IDs may be null or duplicated, and each input row
is treated as a separate record. Output columns overwrite input columns with the same name; all other columns pass
through unchanged. Intermediate tables are stored in the directory set by `spark.checkpoint.dir`.
"""
