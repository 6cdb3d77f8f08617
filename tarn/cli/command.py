"""Options and lake access helpers shared by all CLI commands."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tarn.ml.recipe import STANDARD_RECIPE, Recipe
from tarn.ml.training import LINEAR_CLASSIFIERS, TUNED_LOGISTIC
from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
)
from tarn.sources import files
from tarn.sources.lake import Lake
from tarn.sources.published import current_path
from tarn.sources.run_log import RunLog
from tarn.sources.tables import read_raw_table, stop_list

MAX_DISPLAY_ROWS = 50
CLASSIFIERS = {
    classifier.name: classifier for classifier in (TUNED_LOGISTIC, *LINEAR_CLASSIFIERS)
}


class Option:
    """A command-line flag and its ``add_argument`` keyword arguments."""

    def __init__(self, flag: str, **kwargs: Any) -> None:
        self.flag = flag
        self.details = kwargs


MASK_OPTIONS = (
    Option("--policy", help="JSON file that maps column names to mask kinds"),
    Option(
        "--salt-file", help="file that holds a secret salt; turns on strict masking"
    ),
)
RECIPE_OPTIONS = (
    Option(
        "--buckets", type=int, default=STANDARD_RECIPE.n_buckets, help="hashed features"
    ),
    Option(
        "--vector-size",
        type=int,
        default=STANDARD_RECIPE.vector_size,
        help="of word vectors",
    ),
    Option(
        "--min-count",
        type=int,
        default=STANDARD_RECIPE.min_count,
        help="for a word vector",
    ),
    Option(
        "--hold-out-test-text",
        action="store_true",
        help="fit features on training rows only",
    ),
    Option(
        "--classifiers", nargs="+", choices=CLASSIFIERS, default=[TUNED_LOGISTIC.name]
    ),
    Option(
        "--parallel-fits",
        type=int,
        default=STANDARD_RECIPE.parallel_fits,
        help="at one time",
    ),
)
ALARMS_OPTION = Option("--alarms", help="JSON file that lists alarm definitions")
DATABASE_OPTION = Option("--database", help="catalog database of the lake's tables")


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows without truncating values."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)


@dataclass(frozen=True)
class Job:
    """Execution context for a single run of a command."""

    spark: SparkSession
    lake: Lake
    log: RunLog
    arguments: Namespace

    def raw(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table from the lake's raw layer."""
        return read_raw_table(self.spark, self.lake.raw(table), table, spread)

    def processed_reviews(self) -> str:
        """Return the path of the current processed reviews, whichever command wrote them."""
        return current_path(self.spark, self.lake, "processed", "reviews")

    def stop_words(self) -> list[str]:
        """Load the lake's stop words, falling back to Spark's default English list."""
        if files.exists(self.spark, self.lake.raw("stop_words")):
            return stop_list(self.raw("stop_words"))
        return StopWordsRemover.loadDefaultStopWords("english")

    def masking(self) -> tuple[Policy, MaskOptions]:
        """Resolve the masking policy and options from the ``MASK_OPTIONS`` arguments."""
        policy = PERSONAL_DATA_POLICY
        options = DEFAULT_MASK_OPTIONS
        if self.arguments.policy:
            policy = files.read_json(self.spark, self.arguments.policy)
        if self.arguments.salt_file:
            salt = files.read_text(self.spark, self.arguments.salt_file)
            options = MaskOptions.strict(salt.rstrip("\r\n"))
        return policy, options

    def recipe(self) -> Recipe:
        """Build the feature and classifier configuration from the ``RECIPE_OPTIONS`` arguments."""
        args = self.arguments
        classifiers = [CLASSIFIERS[name] for name in args.classifiers]
        feature_params = args.buckets, args.vector_size, args.min_count
        return Recipe(
            *feature_params, args.hold_out_test_text, classifiers, args.parallel_fits
        )

    def definitions(self, path: str | None, cls: type, default: Sequence) -> Sequence:
        """Load ``cls`` instances from a JSON file, or return ``default`` if no path is given."""
        return (
            [cls(**fields) for fields in files.read_json(self.spark, path)]
            if path
            else default
        )


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its :class:`Job` handler function."""

    run: Callable[[Job], None]
    options: Sequence[Option] = ()

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name with underscores replaced by hyphens."""
        return self.run.__name__.replace("_", "-")

    def execute(self, spark: SparkSession, args: Namespace) -> None:
        """Run the command and record it as a single run in the lake's run log."""
        with RunLog(spark, args.lake.run_log, self.name) as log:
            self.run(Job(spark, args.lake, log, args))
