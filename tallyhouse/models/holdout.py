"""Deterministic train/test splitting for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.functions.text import normalize_business_id

HOLDOUT_MODULUS = 5
SEED = 1


def is_held_out(business_id: Column | str, seed: int = SEED) -> Column:
    """Flag about 20% of business IDs as holdout by hash, so rows with the same ID are always in the same split."""
    return (
        pmod(
            xxhash64(lit(seed), normalize_business_id(business_id)),
            lit(HOLDOUT_MODULUS),
        )
        == 0
    )
