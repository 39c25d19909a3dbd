"""Encryption of subscribers' personal data with AES-256-GCM.

Spark's ``aes_encrypt`` in GCM mode draws a random IV per value and appends an
authentication tag, so equal plaintexts give different ciphertexts and any
change to a ciphertext makes ``aes_decrypt`` fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import nfc

PII_COLUMNS = ("full_name", "email", "phone", "birth_date")


def normalised_pii(df: DataFrame) -> DataFrame:
    """The exact plaintexts that are encrypted: NFC name, trimmed lower email, ISO date."""
    return df.select(
        "user_id", nfc("full_name").alias("full_name"), F.lower(F.trim("email")).alias("email"),
        F.col("phone"), F.date_format("birth_date", "yyyy-MM-dd").alias("birth_date"),
        "country", "signup_at", "marketing_opt_in")


def _enc(c: Column, key: Column) -> Column:
    return F.when(c.isNotNull(), F.aes_encrypt(c, key, F.lit("GCM"), F.lit("DEFAULT")))


def _secret(df: DataFrame, key: bytes) -> Column:
    """The key as a value that Spark looks up at run time, so that no plan or event log shows it."""
    return df.sparkSession.createDataFrame([(bytearray(key),)], "secret binary").scalar()


def protect(subscribers: DataFrame, key: bytes) -> DataFrame:
    """Replace each personal-data column with its ciphertext (NULL stays NULL)."""
    if len(key) != 32:
        raise ValueError("key must be 256 bits (32 bytes)")
    k = _secret(subscribers, key)
    n = normalised_pii(subscribers)
    return n.select("user_id", *[_enc(F.col(c), k).alias(f"{c}_enc") for c in PII_COLUMNS],
                    "country", "signup_at", "marketing_opt_in")


def decrypt(protected: DataFrame, key: bytes) -> DataFrame:
    k = _secret(protected, key)
    return protected.select(
        "user_id", *[F.aes_decrypt(F.col(f"{c}_enc"), k, F.lit("GCM"), F.lit("DEFAULT"))
                     .cast("string").alias(c) for c in PII_COLUMNS])


def round_trip_failures(subscribers: DataFrame, protected: DataFrame, key: bytes) -> DataFrame:
    """Rows whose decrypted values differ from the normalised plaintexts."""
    plain = normalised_pii(subscribers).select("user_id", *PII_COLUMNS)
    back = decrypt(protected, key)
    j = plain.alias("a").join(back.alias("b"), "user_id", "full_outer")
    bad = None
    for c in PII_COLUMNS:
        d = ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        bad = d if bad is None else bad | d
    return j.where(bad)
