"""The order-line fact for readers outside the company: shoppers and orders carry
references in place of their ids, so baskets and histories stay whole."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.baskets import fact_from
from aislewise.session import scratch_dir

#: For exports that no later one is to be joined with: new in each process.
ONE_TIME_SECRET = secrets.token_hex(32)


def _reference(kind: str, secret: str, place: bool = False):
    """Keyed hashes of ids, or with ``place`` their first 63 bits as a number. They are
    computed in Python so that the secret is in no query plan or log, as a literal of a
    built-in hash function would be."""
    key = secret.encode()

    def refer(ids: pd.Series) -> pd.Series:
        # The lines of an order lie together, so each id of a batch is hashed once.
        codes, known = pd.factorize(ids)
        digests = [hmac.digest(key, f"{kind}:{x}".encode(), "sha256") for x in known]
        found = [int.from_bytes(x[:8]) >> 1 for x in digests] if place else [x.hex() for x in digests]
        return pd.Series([*found, None], dtype="Int64" if place else object).take(codes).reset_index(drop=True)

    return F.pandas_udf(refer, "long" if place else "string")


def share_order_lines(fact: DataFrame, secret: str, path: str) -> DataFrame:
    """Write ``fact`` to the new folder ``path`` with order_ref and user_ref in place
    of order_id and user_id, and return the written rows.

    With one ``secret``, an id has the same reference in every export. Nobody can
    compute or check one without it. A NULL id has a NULL reference. Rows are
    dealt and sorted by reference, as their order would else follow the ids. They
    move with their short ids and get the long references last. As the lines of an
    order stay together, its references take little space in the files.
    """
    if not secret:
        raise ValueError("a secret is needed to share order lines")
    # As text, so that pandas doesn't turn ids beside NULLs into floating-point numbers.
    text = lambda x: F.col(x).cast("string")
    placed = fact.withColumn("_place", F.coalesce(_reference("order", secret, place=True)(text("order_id")), "product_id"))
    dealt = placed.repartition("_place").sortWithinPartitions("_place", "product_id")
    shared = dealt.select(*[
        _reference(x.removesuffix("_id"), secret)(text(x)).alias(x.replace("_id", "_ref")) if x in ("order_id", "user_id") else x
        for x in fact.columns
    ])
    shared.write.option("compression", "zstd").parquet(path)
    return fact.sparkSession.read.schema(shared.schema).parquet(path)


def share_order_lines_query(spark: SparkSession, base_dir: str, secret: str = ONE_TIME_SECRET) -> DataFrame:
    return share_order_lines(fact_from(spark, base_dir), secret, scratch_dir(spark, "shared-lines"))
