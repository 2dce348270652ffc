"""Resolve claim numbers in a request stream using keyed state lookups."""

from pyspark.sql import DataFrame

from claimpost.plans.letters.routing import build_claim_index, claim_number_key
from claimpost.streaming.state import StateTable


class ClaimNumberLookup:
    """Maps claim numbers to ``claim_id`` for one stream, using an index staged at ``path``."""

    def __init__(self, claims: DataFrame, path: str, edition: str | None = None):
        self._index = StateTable(build_claim_index(claims), "number_key", path, edition)

    def refresh(self, claims: DataFrame) -> None:
        """Resolve subsequent requests against ``claims``, without stopping the stream."""
        self._index.refresh(build_claim_index(claims))

    def index_for(self, requests: DataFrame) -> DataFrame:
        """Return a stream of the claim index rows needed by each batch of ``requests``."""
        return self._index.rows_for(requests.select(claim_number_key()))
