"""Column expressions: date parts, unit conversion, payload decoding and text formatting.

All of them are built from ``pyspark.sql.functions`` and stay inside whole-stage codegen,
except :mod:`lakeworks.functions.literal`, which decodes Python-style literals with an
Arrow-batched pandas UDF.
"""
