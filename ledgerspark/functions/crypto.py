"""Column encryption with AES-256-GCM under a master key."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_KDF_SALT = b"ledgerspark master key"
_KDF_ITERATIONS = 200_000


class MasterKey:
    """Encrypts and decrypts text columns.

    A key passed to Spark as a literal would leak into query plans and event logs. The key is
    instead stored in a single-row DataFrame and read through a scalar subquery, so plans show
    only a column name.
    """

    def __init__(self, spark: SparkSession, secret: str | bytes) -> None:
        """``secret`` is either a passphrase to derive the key from or a raw 32-byte key."""
        if not secret or (isinstance(secret, bytes) and len(secret) != 32):
            raise ValueError(
                "the master key is a passphrase that is not empty, or 32 bytes"
            )
        key = secret
        if isinstance(secret, str):
            key = hashlib.pbkdf2_hmac(
                "sha256", secret.encode(), _KDF_SALT, _KDF_ITERATIONS
            )
        self._key = spark.sql("VALUES (:key) AS keys(master_key)", {"key": key})

    @classmethod
    def random(cls, spark: SparkSession) -> MasterKey:
        """Generate an ephemeral key for dry runs whose output is discarded."""
        return cls(spark, secrets.token_urlsafe(32))

    def encrypt(self, text: Column | str) -> Column:
        """Encrypt text non-deterministically. Null or empty input returns null."""
        plaintext = F.encode(F.nullif(text, F.lit("")), "UTF-8")
        return F.aes_encrypt(plaintext, self._key.scalar(), F.lit("GCM"))

    def decrypt(self, ciphertext: Column | str) -> Column:
        """Return the plaintext, or null if the input is null or this key cannot decrypt it."""
        return F.try_aes_decrypt(ciphertext, self._key.scalar(), F.lit("GCM")).cast(
            "string"
        )

    def reseal(self, ciphertext: Column | str, old_key: MasterKey) -> Column:
        """Re-encrypt with this key, keeping empty strings; null if ``old_key`` cannot decrypt."""
        return F.aes_encrypt(
            old_key.decrypt(ciphertext), self._key.scalar(), F.lit("GCM")
        )

    def fingerprint(self, ciphertext: Column | str) -> Column:
        """Return the SHA-256 digest of a non-empty secret to verify that it can be decrypted."""
        return F.sha2(F.nullif(self.decrypt(ciphertext), F.lit("")), 256)
