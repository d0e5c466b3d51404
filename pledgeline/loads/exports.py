"""CSV exports of late lines for each responsible party. The files round-trip losslessly."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgeline.columns import ROW_ID_COLUMNS
from pledgeline.loads.publishing import PROMISE_MONTH
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import LATE_MEASURE, promise_lines
from pledgeline.session import SMALL_SPLITS, step_defaults
from pledgeline.sources.dated_table import ConcurrentWriteError
from pledgeline.sources.folder import Folder
from pledgeline.sources.scratch import new_scratch_path

PARTIES = ("VENTE", "IT", "DISPO", "ENT", "TPT")

# Multiline CSV files are not splittable, so this limits how much a single task reads.
MAX_ROWS_PER_FILE = 500_000

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class TextExport:
    """Versioned CSV export in which each version atomically replaces the previous one.

    Each export is written to a new folder, `<path>/export-<number>-<id>`, and committed with a small manifest
    in `<path>/versions`. Readers never see mixed versions, and old files are kept since they may still be in use.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._versions = Folder(spark, f"{self._path}/versions")

    @property
    def folder(self) -> str:
        """The path of the current export's folder."""
        return f"{self._path}/{self._current()['folder']}"

    def write(self, rows: DataFrame, apart_by: Sequence[str]) -> None:
        """Write `rows` partitioned by the `apart_by` columns, and commit them as the current export."""
        version = int(max(self._version_files(), default="0").removesuffix(".json")) + 1
        folder = f"export-{version}-{uuid.uuid4().hex}"
        writer = rows.hint("rebalance", *apart_by).write.partitionBy(*apart_by)
        with step_defaults(rows.sparkSession, SMALL_SPLITS):
            writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
                f"{self._path}/{folder}"
            )
        manifest = json.dumps({"folder": folder, "schema": rows.schema.jsonValue()})
        if not self._versions.publish(f"{version:08d}.json", manifest):
            raise ConcurrentWriteError(
                f"export {version} of {self._path} was written by another job"
            )

    def read(self) -> DataFrame:
        """Read the current export using the schema it was written with."""
        schema = StructType.fromJson(self._current()["schema"])
        # Spark only distinguishes nulls from empty strings if `nullValue` is a sentinel that never occurs in the data.
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return (
            self._spark.read.schema(schema)
            .options(**options)
            .csv(self.folder)
            .select(schema.names)
        )

    def _version_files(self) -> list[str]:
        return [name for name in self._versions.names_in() if name.endswith(".json")]

    def _current(self) -> dict:
        if not (versions := self._version_files()):
            raise FileNotFoundError(f"nothing has been exported to {self._path}")
        return json.loads(self._versions.read(max(versions)))


def party_late_extracts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export late lines partitioned by party and promise month, then read back and return the main columns."""
    export = TextExport(spark, target or new_scratch_path(spark, "party-extracts"))
    late_df = promise_lines(spark, source_dir, run).filter(f"{LATE_MEASURE} > 0")
    party_df = late_df.select(
        "*",
        F.substring_index("responsabilite", " ", 1).alias("party"),
        PROMISE_MONTH.column,
    )
    export.write(
        party_df.filter(F.col("party").isin(*PARTIES)),
        apart_by=("party", PROMISE_MONTH.name),
    )
    return export.read().select(
        *(
            "party",
            PROMISE_MONTH.name,
            *ROW_ID_COLUMNS,
            "date_liv_initiale",
            "code_entrepot",
            "num_foucom",
        ),
        *(
            "nom_transporteur_agg",
            "datetime_livraison",
            "commentaire",
            "responsabilite",
            LATE_MEASURE,
        ),
    )
