"""Synthetic labelled examples of common credential types, generated from their layouts.

A corpus only provides labels for credentials that are explicitly identified in it. These examples
let the scan also learn formats that appear without such context. None of them is a real credential.
"""

import random
from collections.abc import Iterable
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class CredentialLayout(NamedTuple):
    """A fixed prefix followed by `length` random characters from `alphabet`."""

    kind: str
    prefix: str
    alphabet: str
    length: int


# The publicly known prefixes, alphabets and lengths of common access tokens.
COMMON_LAYOUTS = (
    CredentialLayout("aws_session_key", "ASIA", ascii_uppercase + "234567", 16),
    CredentialLayout("github_token", "ghp_", ascii_letters + digits, 36),
    CredentialLayout("gitlab_token", "glpat-", ascii_letters + digits + "-_", 20),
    CredentialLayout("google_api_key", "AIza", ascii_letters + digits + "-_", 35),
    CredentialLayout("hugging_face_token", "hf_", ascii_letters, 34),
    CredentialLayout("npm_token", "npm_", ascii_letters + digits, 36),
    CredentialLayout("stripe_key", "sk_live_", ascii_letters + digits, 24),
)


def generate_credentials(
    spark: SparkSession,
    layouts: Iterable[CredentialLayout] = COMMON_LAYOUTS,
    n_examples: int = 300,
) -> DataFrame:
    """Deterministically generate `n_examples` rows of `kind` and `value` for each layout."""
    kinds, values = [], []
    for kind, prefix, alphabet, length in layouts:
        rng = random.Random(kind)
        kinds += [kind] * n_examples
        values += [
            prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(n_examples)
        ]
    schema = pa.schema({"kind": pa.string(), "value": pa.string()})
    return spark.createDataFrame(pa.table([kinds, values], schema=schema))
