"""Column expressions: portable hashes, Pearson from sums, fold, error buckets."""

from likewise.functions.hashing import (PRIME, hash_coefficients, hashed_id,
                                        md5_prefix_col, md5_prefix_int, min_hash,
                                        plane_weight)
from likewise.functions.stats import (ERROR_BUCKETS, error_bucket_counts,
                                      fold_out_of_range, pearson_from_sums)

__all__ = [
    "PRIME", "hash_coefficients", "hashed_id", "md5_prefix_col", "md5_prefix_int",
    "min_hash", "plane_weight", "ERROR_BUCKETS", "error_bucket_counts",
    "fold_out_of_range", "pearson_from_sums",
]
