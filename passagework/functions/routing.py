"""Deterministic bucket and namespace assignment based only on a user's email address."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, current_user, lit, regexp_extract, split


def stable_bucket(text: Column, num_buckets: int = 5) -> Column:
    """Assign a bucket from 1 to `num_buckets` based on the sum of the text's code points."""
    code_point_sum = aggregate(
        split(text, ""), lit(0).cast("bigint"), lambda acc, char: acc + F.ascii(char)
    )
    return (code_point_sum % num_buckets + 1).cast("int")


def user_namespace(email: Column | None = None) -> Column:
    """Extract the text before the first `@` or `.` in `email`, which defaults to the current user."""
    return regexp_extract(current_user() if email is None else email, r"\A[^@.]*", 0)
