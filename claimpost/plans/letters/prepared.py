"""Bucketed book snapshots, written once per refresh and reused by downstream letter jobs.

When reading the source tables, every job pivots and shuffles all coverage rows. Even a single-claim
lookup scans three full tables, since filtering on a key that needs normalizing prevents file
skipping. A prepared book stores the normalized keys and is bucketed and sorted by them::

    edition-<time>/claims/           by claim number
    edition-<time>/vehicles/         by the associated claim number
    edition-<time>/coverage/         pivoted, by the fingerprint of policy and VIN
    edition-<time>/busy_coverage/    coverage for hot keys (the few vehicles with very many claims)

The key includes the VIN, so a fleet's vehicles are spread across all buckets. Pass a
``PreparedSource`` to any job in place of its location to use the latest complete snapshot.
"""

from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.operators.joins import (
    bucketed_lookup_join,
    fingerprint,
    lookup_join,
    semi_join,
)
from claimpost.plans.letters.book import COVERAGE_KEYS, Book
from claimpost.plans.letters.datasets import build_combined_letter_data, look_up_claims
from claimpost.plans.letters.routing import deduplicate_requests, claim_number_key
from claimpost.sources.bucketed import (
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.tables import Location, MappedSource, read_table
from claimpost.sources.workspace import make_unique_name, make_unique_path, materialize

# Maximum number of keys pushed down as an IN filter. Larger key sets rely on the regular join.
MAX_LISTED_KEYS = 2_000

_COMPLETE = "_COMPLETE"
_VEHICLE_FINGERPRINT = "vehicle_fingerprint"
_JOIN_KEYS = list(COVERAGE_KEYS.values())


@dataclass(frozen=True)
class BookSnapshot:
    """The stored tables of a prepared book, optionally filtered to a subset of claims."""

    claims: DataFrame
    vehicles: DataFrame
    coverage: DataFrame
    busy_coverage: DataFrame


@dataclass(frozen=True)
class PreparedBook(Book):
    """A book backed by a snapshot (``edition``) that stores the precomputed pivot of ``pivoted``.

    Falls back to ``Book`` behavior if ``coverages`` is replaced or matching is case-sensitive.
    """

    edition: BookSnapshot = field(kw_only=True)
    pivoted: DataFrame = field(kw_only=True)

    @classmethod
    def of(cls, edition: BookSnapshot, coverages: DataFrame) -> Self:
        base_tables = (
            table.drop("number_key", _VEHICLE_FINGERPRINT)
            for table in (edition.claims, edition.vehicles)
        )
        return cls(*base_tables, coverages, edition=edition, pivoted=coverages)

    def only(self, wanted: DataFrame, row_count: int) -> Self:
        filtered = super().only(wanted, row_count)
        return (
            replace(filtered, coverages=self.coverages)
            if self._is_pivoted
            else filtered
        )

    def around(self, requests: DataFrame) -> Self:
        is_requested = _build_pushdown_filter(requests.select(claim_number_key()))
        vehicles = self.edition.vehicles.where(is_requested)
        filtered_snapshot = replace(
            self.edition,
            claims=self.edition.claims.where(is_requested),
            vehicles=vehicles,
            coverage=self.edition.coverage.where(
                _build_pushdown_filter(vehicles.select(_VEHICLE_FINGERPRINT))
            ),
        )
        book = PreparedBook.of(filtered_snapshot, self.pivoted)
        return replace(
            book, coverages=self.coverages, case_sensitive=self.case_sensitive
        )

    def join_coverage(self, keyed: DataFrame) -> DataFrame:
        if not self._is_pivoted:
            return super().join_coverage(keyed)
        snapshot = self.edition
        return bucketed_lookup_join(
            keyed,
            snapshot.coverage,
            _VEHICLE_FINGERPRINT,
            snapshot.busy_coverage,
            _JOIN_KEYS,
        )

    @property
    def _is_pivoted(self) -> bool:
        return self.coverages is self.pivoted and not self.case_sensitive


@dataclass(frozen=True)
class PreparedSource(MappedSource):
    """A source that reads letter data from the prepared book at ``path``."""

    path: str

    @classmethod
    def of(cls, source: Location, path: str) -> Self:
        if isinstance(source, MappedSource):
            return cls(source.location, source.tables, path)
        return cls(str(source), {}, path)

    def book(self, spark: SparkSession) -> PreparedBook:
        folder = _find_latest_snapshot(spark, self.path)
        if folder is None:
            raise FileNotFoundError(f"no book has been prepared at {self.path}")
        tables = (
            read_bucketed(spark, folder / name)
            for name in ("claims", "vehicles", "coverage")
        )
        snapshot = BookSnapshot(*tables, spark.read.parquet(folder / "busy_coverage"))
        return PreparedBook.of(snapshot, read_table(spark, self, "coverages"))


def prepare_book(spark: SparkSession, source: Location, path: str) -> PreparedSource:
    """Write a new snapshot of the source tables under ``path``, retaining earlier snapshots."""
    book = Book(
        *(
            read_table(spark, source, name)
            for name in ("claims", "vehicles", "coverages")
        )
    )
    snapshot_folder = NewFolder(spark, f"{path}/{make_unique_name('edition')}")
    try:
        _write_snapshot(book, snapshot_folder)
    except Exception:
        snapshot_folder.remove()
        raise
    snapshot_folder.write_text(_COMPLETE)
    return PreparedSource.of(source, path)


def prepared_letter_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the book for downstream letter jobs and return the data for both letter types."""
    path = f"{out_dir or make_unique_path(spark, 'prepared')}/book"
    return build_combined_letter_data(spark, prepare_book(spark, data_dir, path))


def most_requested_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, numbers: int = 10
) -> DataFrame:
    """Return acknowledgment data for the most frequently requested claim numbers.

    Each row includes its claim number's ``request_count``; ties go to the lower claim number. Claims
    are looked up in the book written by ``prepared_letter_data``, which is prepared if missing.
    """
    path = f"{out_dir or make_unique_path(spark, 'prepared')}/book"
    if _find_latest_snapshot(spark, path) is None:
        prepare_book(spark, data_dir, path)
    book = PreparedSource.of(data_dir, path).book(spark)
    requests = deduplicate_requests(read_table(spark, data_dir, "letter_requests"))
    request_counts = requests.groupBy(claim_number_key()).agg(
        F.count("*").alias("request_count")
    )
    matched_counts = semi_join(request_counts, book.edition.claims, ["number_key"])
    top_counts = materialize(
        matched_counts.orderBy(F.desc("request_count"), "number_key").limit(numbers)
    )
    claim_data = look_up_claims(
        book, top_counts.select(F.col("number_key").alias("claim_number"))
    )
    return lookup_join(
        claim_data.select("*", claim_number_key()), top_counts, ["number_key"]
    ).drop("number_key")


def _write_snapshot(book: Book, folder: Folder) -> None:
    spark = book.claims.sparkSession
    claims = book.claims.select("*", claim_number_key())
    write_bucketed(claims, folder / "claims", "number_key", claims.count())

    normalized_keys = {
        key: normalize_key(raw_col) for raw_col, key in COVERAGE_KEYS.items()
    }
    claim_keys = claims.select("claim_id", "number_key", "policy_number")
    claim_vehicles = lookup_join(book.vehicles, claim_keys, ["claim_id"])
    vehicle_count = book.vehicles.count()
    claim_vehicles = claim_vehicles.withColumns(normalized_keys).withColumn(
        _VEHICLE_FINGERPRINT, fingerprint(_JOIN_KEYS)
    )
    vehicles = claim_vehicles.select(
        *book.vehicles.columns, "number_key", _VEHICLE_FINGERPRINT
    )
    write_bucketed(vehicles, folder / "vehicles", "number_key", vehicle_count)

    coverage = (
        book.keyed_coverage()
        .withColumn(_VEHICLE_FINGERPRINT, fingerprint(_JOIN_KEYS))
        .dropna(subset=_JOIN_KEYS)
    )
    insured_count_df = book.coverages.withColumns(normalized_keys).agg(
        F.approx_count_distinct(fingerprint(_JOIN_KEYS))
    )
    write_bucketed(
        coverage,
        folder / "coverage",
        _VEHICLE_FINGERPRINT,
        insured_count := insured_count_df.first()[0],
    )

    # A hot key has over half an average bucket's rows, capping hot keys at twice the bucket count.
    is_hot_key = F.col("count") > vehicle_count / (
        2 * compute_bucket_count(spark, insured_count)
    )
    hot_keys = (
        claim_vehicles.dropna(subset=_JOIN_KEYS)
        .groupBy(*_JOIN_KEYS)
        .count()
        .where(is_hot_key)
        .drop("count")
    )
    stored_coverage = read_bucketed(spark, folder / "coverage").drop(
        _VEHICLE_FINGERPRINT
    )
    hot_coverage = semi_join(
        stored_coverage,
        hot_keys,
        _JOIN_KEYS,
        2 * compute_bucket_count(spark, insured_count),
    )
    lookup_join(hot_keys, hot_coverage, _JOIN_KEYS).write.parquet(
        folder / "busy_coverage"
    )


def _find_latest_snapshot(spark: SparkSession, path: str) -> Folder | None:
    snapshots = (
        Folder(spark, f"{path}/{name}")
        for name in reversed(Folder(spark, path).names())
    )
    return next(
        (snapshot for snapshot in snapshots if snapshot.contains(_COMPLETE)), None
    )


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build an IN filter from a single key column, or a no-op filter if there are too many keys."""
    values = [value for (value,) in keys.dropna().distinct().take(MAX_LISTED_KEYS + 1)]
    return (
        F.col(keys.columns[0]).isin(values)
        if len(values) <= MAX_LISTED_KEYS
        else F.lit(True)
    )
