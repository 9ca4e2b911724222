"""Encryption at rest for PII columns in a job's intermediate data."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    from_json,
    lit,
    struct,
    to_json,
)

from orderline.schema import PII_COLUMNS
from orderline.sources.tables import TableFolder

_KEY_BYTES = 32


def write_encrypted(
    folder: TableFolder,
    name: str,
    rows: DataFrame,
    columns: Sequence[str] = PII_COLUMNS,
) -> DataFrame:
    """Write `rows` with `columns` encrypted and return a DataFrame that decrypts them on read.

    The key is generated per call and exists only in the returned query plan, so files left by a
    killed job expose no PII. Queries that select only other columns skip decryption.
    """
    key = lit(secrets.token_bytes(_KEY_BYTES))
    pii_schema = rows.select(*columns).schema
    encrypted = aes_encrypt(to_json(struct(*columns)), key)
    stored_df = folder.write(name, rows.withColumn("sealed", encrypted).drop(*columns))
    decrypted = from_json(aes_decrypt("sealed", key).cast("string"), pii_schema)
    return (
        stored_df.select("*", decrypted.alias("opened"))
        .select("*", "opened.*")
        .select(*rows.columns)
    )
