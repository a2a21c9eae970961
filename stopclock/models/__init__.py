"""Models trained on historical data. Each is fitted with Spark jobs and saved to a folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

TEST_DAYS = 4


def split_by_date(
    df: DataFrame, reference_df: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test), holding out the last `test_days` calendar days up to `reference_df`'s latest date."""
    latest_date = reference_df.agg(F.max("service_date")).first()[0]
    is_test = datediff(lit(latest_date).cast("date"), "service_date") < test_days
    return df.where(~is_test), df.where(is_test)
