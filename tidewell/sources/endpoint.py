"""Configurable data sources and sinks."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewell.session import configure_session
from tidewell.sources.schemas import to_ddl

JDBC = "jdbc"


@dataclass(frozen=True)
class Endpoint:
    """A Spark source or sink. Put URLs and credentials in `options`, which is omitted from repr.

    `arrival_field` is the optional field in which a document store records when a version
    became visible.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    arrival_field: str | None = None

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        """Read the source as a batch DataFrame with the given schema."""
        reader = (
            configure_session(spark).read.format(self.format).options(**self.options)
        )
        if self.format != JDBC:
            return reader.schema(to_ddl(schema)).load(self.path)
        # JDBC sources reject a user-specified schema, so cast the columns after loading.
        columns = [
            col(name).cast(sql_type).alias(name) for name, sql_type in schema.items()
        ]
        return reader.load().select(columns)

    def read_stream(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        """Read the source as a streaming DataFrame with the given schema."""
        reader = (
            configure_session(spark)
            .readStream.format(self.format)
            .options(**self.options)
        )
        return reader.schema(to_ddl(schema)).load(self.path)

    def append(self, df: DataFrame, **default_options: str) -> None:
        """Append rows to the sink. The endpoint's own options override `default_options`."""
        writer = df.write.format(self.format).options(
            **{**default_options, **self.options}
        )
        writer.mode("append").save(self.path)


def load_endpoints(path: str) -> dict[str, Endpoint]:
    """Load endpoints, keyed by name, from a TOML file with one table per endpoint.

    In option values, `${NAME}` expands to an environment variable, which keeps credentials out of
    the file. Use `$$` for a literal dollar sign.
    """
    endpoints = {}
    for name, config in tomllib.loads(Path(path).read_text(encoding="utf-8")).items():
        options = {
            key: Template(str(value)).substitute(os.environ)
            for key, value in config.pop("options", {}).items()
        }
        endpoints[name] = Endpoint(**config, options=options)
    return endpoints
