"""CSV export of the customer mart, and loading it back with its fixed typed schema.

The export writes a header line, ISO dates, decimals with exactly two places and
NULL as an empty field. Values keep their leading and trailing spaces; fields are
quoted only where they hold a comma, a quote or a line end, inner quotes doubled.
Loading binds fields by position and fails on any value that does not parse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.schemas import CUSTOMER_KPIS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a mart as a folder of UTF-8 CSV files with a header line (new folder)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_mart_csv(spark: SparkSession, path: str, schema=CUSTOMER_KPIS_SCHEMA) -> DataFrame:
    """Load an exported mart folder by position with its typed schema.

    Fields are read as text first. One that does not fit its type exactly, such as a
    third decimal place, fails the load, and so does a row with too few fields.
    """
    text = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    rows = (spark.read.schema(text).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", "true")
            .option("enforceSchema", "true").csv(path))
    return rows.select(*[_exactly(field) for field in schema])


def _exactly(field: T.StructField) -> Column:
    """A text column as the field's type, or an error where the text has another form."""
    value, kind = F.col(field.name), field.dataType
    if isinstance(kind, T.StringType):
        return value
    form = r"^-?[0-9]+$"
    if isinstance(kind, T.DecimalType):
        form = rf"^-?[0-9]+(\.[0-9]{{1,{kind.scale}}})?$"
    elif isinstance(kind, T.DateType):
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    typed = F.when(value.rlike(form), value.try_cast(kind))
    problem = F.raise_error(F.concat(F.lit(f"{field.name} does not fit {kind.simpleString()}: "), value))
    return F.when(value.isNull() | typed.isNotNull(), typed).otherwise(problem.cast(kind)).alias(field.name)
