"""Declarative data quality checks. A check passes if it produces no violations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import lookup, with_size_stats
from earshot.operators.reshape import union_by_name


@dataclass(frozen=True)
class RowCheck:
    """Row-level check. Rows for which ``fails`` evaluates to null pass."""

    column: str
    name: str
    fails: Callable[[Column], Column]

    def failed(self) -> Column:
        return self.fails(F.col(self.column))


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that reports one violation per duplicated non-null value."""

    column: str
    name = "unique"

    def repeated(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(self.column).agg(F.count("*").alias("occurrences"))
        return counts.filter(
            F.col(self.column).isNotNull() & (F.col("occurrences") > 1)
        )


@dataclass(frozen=True)
class ForeignKey:
    """Fails for each row whose non-null value is missing from the same column of ``parent``."""

    column: str
    parent: str
    name = "relationships"

    def orphans(self, df: DataFrame, parent: DataFrame) -> DataFrame:
        """Return orphaned rows.

        Missing keys are computed first, which avoids shuffling ``df`` when there are few of them.
        """
        child_keys = df.select(self.column).dropna().distinct()
        missing_keys = with_size_stats(
            child_keys.join(parent.select(self.column), self.column, "left_anti")
        )
        return lookup(df, missing_keys, [self.column], "left_semi")


Check = RowCheck | Unique | ForeignKey


def not_null(column: str) -> RowCheck:
    return RowCheck(column, "not_null", lambda value: value.isNull())


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    return RowCheck(column, "accepted_values", lambda value: ~value.isin(*values))


def between(column: str, low: float, high: float) -> RowCheck:
    return RowCheck(column, "between", lambda value: ~value.between(low, high))


def primary_key(column: str) -> list[Check]:
    return [not_null(column), Unique(column)]


def find_violations(
    tables: Mapping[str, DataFrame], table_name: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per violation in the table: column, check and the failing row as JSON.

    All row checks share one scan. A uniqueness check reads only its own column.
    """
    df = tables[table_name]
    violations = []
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if row_checks:
        failed_checks = F.array_compact(
            F.array(*(F.when(c.failed(), _check_label(c)) for c in row_checks))
        )
        violations.append(
            _format_violations(df.filter(any_failed(row_checks)), failed_checks)
        )
    for check in checks:
        if isinstance(check, Unique):
            violations.append(
                _format_violations(check.repeated(df), F.array(_check_label(check)))
            )
        elif isinstance(check, ForeignKey):
            violations.append(
                _format_violations(
                    check.orphans(df, tables[check.parent]),
                    F.array(_check_label(check)),
                )
            )
    return union_by_name(violations)


def count_failures(
    tables: Mapping[str, DataFrame], table_name: str, checks: Sequence[Check]
) -> DataFrame:
    """Count the ``failures`` of each check, reading only the checked columns."""
    df = tables[table_name]

    def summarize(input_df: DataFrame, counts: dict[Check, Column]) -> DataFrame:
        results = (
            _check_label(check).withField("failures", count)
            for check, count in counts.items()
        )
        return input_df.agg(F.array(*results).alias("results")).select(
            F.inline("results")
        )

    row_check_counts = {
        check: F.count_if(check.failed())
        for check in checks
        if isinstance(check, RowCheck)
    }
    summaries = [summarize(df, row_check_counts)] if row_check_counts else []
    for check in checks:
        if isinstance(check, Unique):
            summaries.append(summarize(check.repeated(df), {check: F.count("*")}))
        elif isinstance(check, ForeignKey):
            summaries.append(
                summarize(
                    check.orphans(df, tables[check.parent]), {check: F.count("*")}
                )
            )
    return union_by_name(summaries)


def any_failed(checks: Sequence[RowCheck]) -> Column:
    """Combine failure predicates with a plain OR so Parquet statistics can prune row groups."""
    first, *rest = checks
    return first.failed() | any_failed(rest) if rest else first.failed()


def _check_label(check: Check) -> Column:
    return F.struct(
        F.lit(check.column).alias("column_name"), F.lit(check.name).alias("check_name")
    )


def _format_violations(failing_rows: DataFrame, labels: Column) -> DataFrame:
    row_json = F.to_json(F.struct(*failing_rows.columns), {"timeZone": "UTC"})
    return failing_rows.select(F.inline(labels), row_json.alias("failing_row"))
