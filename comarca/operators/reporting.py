"""The minimal database behind the territorial workbooks, with keys in place of identifiers.

A key is the AES encryption of an identifier and of what it identifies. Encryption
never maps two values to one, so keys count exactly as the identifiers do, and
without the secret nobody can compute a key or turn one back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.operators.indicators import attention_unit, known_service

# What a key stands for: a person, whatever the service, or an attention of one service.
PERSON = "P"


def opaque_key(kind: Column, identifier: Column, secret: str) -> Column:
    """A key for an integer identifier; equal for equal kinds and identifiers only."""
    # A letter and eight bytes, which fill one cipher block.
    plain = F.concat(F.encode(kind, "UTF-8"), F.unhex(F.lpad(F.hex(identifier.cast("long")), 16, "0")))
    cipher_key = F.lit(bytearray(hashlib.sha256(secret.encode()).digest()))
    return F.lower(F.hex(F.aes_encrypt(plain, cipher_key, F.lit("ECB"))))


def reporting_database(episodes: DataFrame, contacts: DataFrame, secret: str) -> DataFrame:
    """One row per distinct fact that the workbooks count.

    ``kind`` is ``person`` (someone admitted to a service, ``from_on`` the day of
    admission and ``to_on`` that of closing) or ``attention`` (a session, call or
    attended case on the day ``from_on``). ``unit_key`` stands for the person or
    for the attention. No other identifier is kept.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the keys")
    people = episodes.filter(known_service()).select(
        F.lit("person").alias("kind"), "service", "commune_id",
        opaque_key(F.lit(PERSON), F.col("person_id"), secret).alias("unit_key"),
        F.col("admitted_on").alias("from_on"), F.col("closed_on").alias("to_on"))
    letter = F.when(F.col("service") == "SSR", "s").when(F.col("service") == "SIC", "i").otherwise("c")
    attentions = contacts.filter(known_service() & attention_unit().isNotNull()).select(
        F.lit("attention").alias("kind"), "service", "commune_id",
        opaque_key(letter, attention_unit(), secret).alias("unit_key"),
        F.col("contact_on").alias("from_on"), F.lit(None).cast("date").alias("to_on"))
    return people.unionByName(attentions).distinct().select(
        "kind", "service", "commune_id", "unit_key", "from_on", "to_on")


def as_extracts(database: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The database as the two tables that the indicator operators take, keys in place of ids."""
    people = database.filter("kind = 'person'").selectExpr(
        "service", "commune_id", "unit_key as person_id", "from_on as admitted_on", "to_on as closed_on")
    attentions = database.filter("kind = 'attention'").selectExpr(
        "service", "commune_id", "unit_key as contact_id", "unit_key as case_id", "from_on as contact_on")
    return people, attentions
