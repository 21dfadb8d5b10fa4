"""Roll up an audience's matched lines into one candidate per account."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit, struct, transform

from billherald.functions.money import total
from billherald.operators.candidates import (
    DISPLAYED_DETAIL_FIELDS,
    MAX_DISPLAYED_DETAILS,
    build_candidate_summary,
    first_details,
)
from billherald.operators.contacts import attach_contacts
from billherald.operators.skew import lookup, nulls_last_sort_key, top_k
from billherald.session import materialize
from billherald.sources.schemas import CandidateLayout

# Details sort by phone number first, so a prefix of this length splits them into ranges of about 1,000 numbers.
_RANGE_CHARACTERS = 7


@dataclass(frozen=True)
class Audience:
    """The accounts selected for a campaign, kept at line grain until a job requests an output shape.

    ``lines`` has one row per matched line, with the layout's fields and the row's multiplicity in
    ``copies``. ``contacts``, if given, are joined after the rollup. ``keys`` identify a candidate.

    Only :meth:`nested` collects all of an account's details into one row, which Spark limits to 2 GB; a larger
    account fails the job. The other shapes have a bounded row size regardless of account size.
    """

    layout: CandidateLayout
    lines: DataFrame
    contacts: DataFrame | None = None
    keys: tuple[str, ...] = ("ban",)

    def by(self, date_col: str) -> Audience:
        """Return a copy with ``date_col`` prepended to the grouping keys, so each day is rolled up separately."""
        return replace(self, keys=(date_col, *self.keys))

    def without_contacts(self) -> Audience:
        """Return a copy without the contacts join, which can duplicate accounts."""
        return replace(self, contacts=None)

    def materialized(self) -> Audience:
        """Return a copy with its lines materialized, so jobs that read several shapes run the joins only once."""
        required_cols = {
            *self.keys,
            *self.layout.fields,
            *self.layout.detail_fields,
            "copies",
        }
        lines = self.lines.select(
            *(name for name in self.lines.columns if name in required_cols)
        )
        return replace(self, lines=materialize(lines, "audience"))

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return each account's detail count, ``detail_total`` and the maximum of every other field."""
        extra_aggregates = (value.alias(name) for name, value in aggregates.items())
        return self._with_contacts(
            self._rolled_up(self._counted_lines, self.keys, *extra_aggregates)
        )

    def nested(self, with_total: bool = False) -> DataFrame:
        """Return full candidates in the campaign's layout with all details sorted, and optionally ``detail_total``."""
        details_field = self.layout.details_field
        sorted_entries_sql = f"sort_array(collect_list(struct({nulls_last_sort_key(['detail_range'])}, entries))).entries"
        all_details = self._copied(f"flatten({sorted_entries_sql})").alias(
            details_field
        )
        accounts = self._with_contacts(
            self._rolled_up(self.sorted_ranges(), self.keys, all_details)
        )
        output_cols = [
            *self.keys[:-1],
            *self.layout.columns,
            *(["detail_total"] if with_total else []),
        ]
        return accounts.select(
            *(name for name in output_cols if name in accounts.columns)
        )

    def sorted_ranges(self) -> DataFrame:
        """Return the summary and sorted ``entries`` for each range of an account's details.

        This distributes a large account's sort across many tasks, so the final task only concatenates ranges in order.
        """
        lines_with_range = self._counted_lines.withColumn(
            "detail_range", left(self.layout.detail_order[0], lit(_RANGE_CHARACTERS))
        )
        return self._rolled_up(
            lines_with_range,
            [*self.keys, "detail_range"],
            expr(f"{self._entries('copies')} AS entries"),
        )

    def abridged(self) -> DataFrame:
        """Return the summary with only the details displayed in a message."""
        sort_order = [col(name).asc_nulls_last() for name in self._detail_order]
        top_lines = top_k(
            self.lines, self.keys, sort_order, MAX_DISPLAYED_DETAILS, "place"
        ).groupBy(*self.keys)
        displayed_details = first_details(
            self._copied(self._entries(f"least(copies, {MAX_DISPLAYED_DETAILS})"))
        )
        return lookup(
            self.summary(),
            top_lines.agg(displayed_details.alias(self.layout.details_field)),
            self.keys,
            nulls_match=True,
        )

    def briefs(self, extra_fields: Sequence[str] = ()) -> DataFrame:
        """Return one ``candidate`` summary struct per account."""

        def select_displayed_fields(detail: Column) -> Column:
            values = {name: detail[name] for name in self.layout.detail_fields}
            return struct(
                *(
                    values.get(name, lit(None)).alias(name)
                    for name in DISPLAYED_DETAIL_FIELDS
                )
            )

        accounts = self.abridged()
        values = {name: col(name) for name in accounts.columns}
        values["detail_count"] = col(self.layout.count_field)
        values["first_details"] = transform(
            self.layout.details_field, select_displayed_fields
        )
        return accounts.select(
            build_candidate_summary(values, extra_fields).alias("candidate")
        )

    @property
    def _detail_order(self) -> list[str]:
        leading_fields = self.layout.detail_order
        return [
            *leading_fields,
            *(name for name in self.layout.detail_fields if name not in leading_fields),
        ]

    @property
    def _counted_lines(self) -> DataFrame:
        measures = {
            self.layout.count_field: col("copies"),
            "detail_total": col("credit_amount") * col("copies"),
        }
        return self.lines.withColumns(measures)

    def _rolled_up(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        count_field = self.layout.count_field
        scalar_fields = [
            name
            for name in self.layout.fields
            if name in df.columns and name not in (*keys, count_field)
        ]
        return df.groupBy(*keys).agg(
            F.sum(count_field).alias(count_field),
            total("detail_total").alias("detail_total"),
            *(F.max(name).alias(name) for name in scalar_fields),
            *aggregates,
        )

    def _with_contacts(self, accounts: DataFrame) -> DataFrame:
        return (
            accounts
            if self.contacts is None
            else attach_contacts(accounts, self.contacts)
        )

    def _entries(self, copies_sql: str) -> str:
        """Build a SQL aggregate that collects a group's details in sorted order, each with its ``copies`` count."""
        entry_sql = f"struct({nulls_last_sort_key(self._detail_order)} AS detail, int({copies_sql}) AS copies)"
        detail_sql = ", ".join(
            f"line.detail.{name} AS {name}" for name in self.layout.detail_fields
        )
        projection_sql = (
            f"line -> struct(struct({detail_sql}) AS detail, line.copies AS copies)"
        )
        return f"transform(sort_array(collect_list({entry_sql})), {projection_sql})"

    @staticmethod
    def _copied(entries_sql: str) -> Column:
        """Repeat each detail from :meth:`_entries` ``copies`` times. This is deferred until after all shuffles and sorts."""
        return expr(
            f"flatten(transform({entries_sql}, entry -> array_repeat(entry.detail, entry.copies)))"
        )
