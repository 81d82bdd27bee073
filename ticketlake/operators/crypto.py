"""Column encryption at rest with Spark's built-in AES-256-GCM.

Each value is encrypted with a random IV, so equal plaintexts give different
ciphertexts. The key stays in a protected file; plans refer to it by a scalar
subquery that reads the file at run time, so neither plans nor settings nor
the event log hold the key. Under a wrong key decryption gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SHAPE = "^[0-9A-Fa-f]{64}$"


def key_from_file(spark: SparkSession, path: str) -> Column:
    """The 32-byte key that a file holds as 64 hex characters; anything else raises an error."""
    written = F.trim(F.max("value"))
    checked = F.when(written.rlike(KEY_SHAPE), F.unhex(written)).otherwise(F.raise_error(F.lit("the key file must hold 64 hex characters")).cast("binary"))
    return spark.read.text(path, wholetext=False).agg(checked.alias("key")).scalar()


def encrypt_columns(df: DataFrame, cols: list[str], key: Column) -> DataFrame:
    """Add ``<col>_enc`` (AES-256-GCM of the UTF-8 bytes) and drop the plain columns."""
    out = df
    for c in cols:
        out = out.withColumn(
            f"{c}_enc", F.when(F.col(c).isNotNull(), F.aes_encrypt(F.encode(F.col(c), "UTF-8"), key, F.lit("GCM")))
        )
    return out.drop(*cols)


def decrypt_column(c: Column, key: Column) -> Column:
    """Plain text of an encrypted column; NULL where the key does not fit."""
    return F.decode(F.try_aes_decrypt(c, key, F.lit("GCM")), "UTF-8")
