"""Source service feeds for a sync. Pages are decoded once and materialized for downstream steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from lakerecon.model import (
    LISTING_MODES,
    PAGE_KEY,
    SERVICE_MODES,
    SNAPSHOT_KEY,
    TAGGING_MODES,
)
from lakerecon.operators import pages
from lakerecon.operators.entities import filter_cluster_entities
from lakerecon.operators.scopes import with_snapshot_status
from lakerecon.operators.topics import build_descriptors, validate_topics
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import run_concurrently
from lakerecon.sources.scratch import materialize


class Feed:
    """Decoded pages from one service, covering any number of snapshots per cluster."""

    def __init__(self, decoded_pages: DataFrame):
        self.pages = materialize(decoded_pages)
        self.snapshots = pages.compute_snapshot_status(self.pages)

    def entries(
        self, scopes: DataFrame | None = None, complete: DataFrame | None = None
    ) -> DataFrame:
        """Return the entries from all complete snapshots.

        If ``scopes`` is given, filter to those scopes and add ``schema_name``. Pass ``complete``
        to supply the complete snapshots; any extra columns are propagated to their entries.
        """
        if complete is None:
            complete = self.snapshots.filter(pages.is_complete()).select(*SNAPSHOT_KEY)
        if scopes is not None:
            complete = skew_safe_join(
                complete, scopes.select("cluster_id", "schema_name"), ["cluster_id"]
            )
        return pages.explode_entries(self.pages, complete)


def load_all_listings(inputs: Inputs, scopes: DataFrame | None = None) -> Feed:
    """Load all retained topic listings, optionally filtered to the clusters in ``scopes``."""
    return Feed(
        pages.decode_topic_pages(
            _filter_by_clusters(inputs.read("topic_pages"), scopes)
        )
    )


def load_all_fetches(inputs: Inputs, scopes: DataFrame | None = None) -> Feed:
    """Load all retained tag fetches, optionally filtered to the clusters in ``scopes``."""
    raw_pages = inputs.read("tag_pages")
    page_keys = _filter_by_clusters(raw_pages.select(*PAGE_KEY).distinct(), scopes)
    return Feed(
        pages.decode_tag_pages(pages.filter_pages_by_keys(raw_pages, page_keys))
    )


def _filter_by_clusters(df: DataFrame, scopes: DataFrame | None) -> DataFrame:
    return df if scopes is None else matching(df, scopes, ["cluster_id"])


@dataclass(frozen=True)
class CurrentFeed:
    """Decoded pages from one service, with the snapshot selected for syncing each scope."""

    pages: DataFrame
    scopes: DataFrame

    @property
    def live(self) -> DataFrame:
        """Scopes that have a complete snapshot and can be synced."""
        return self.scopes.filter(pages.is_complete())

    @property
    def failed(self) -> DataFrame:
        """Scopes skipped by the sync, with the reason in ``status``."""
        return self.scopes.filter(~pages.is_complete())

    @cached_property
    def entries(self) -> DataFrame:
        """Entries for the live scopes, with their ``schema_name``."""
        return pages.explode_entries(
            self.pages, self.live.select(*SNAPSHOT_KEY, "schema_name")
        )


class Services:
    """Lazily loaded current topic and tag feeds for scopes in the given modes."""

    def __init__(self, inputs: Inputs, modes: Sequence[str] = SERVICE_MODES):
        self.inputs = inputs
        self.listing_modes = [mode for mode in modes if mode in LISTING_MODES]
        self.tagging_modes = [mode for mode in modes if mode in TAGGING_MODES]

    @cached_property
    def listings(self) -> CurrentFeed:
        """The latest topic listing for each scope that syncs tables."""
        return self._current(
            "topic_pages", pages.decode_topic_pages, self.listing_modes
        )

    @cached_property
    def fetches(self) -> CurrentFeed:
        """The latest tag fetch for each scope that syncs tags."""
        return self._current("tag_pages", pages.decode_tag_pages, self.tagging_modes)

    @cached_property
    def topics(self) -> DataFrame:
        """Current listing entries with their validation results."""
        return validate_topics(self.listings.entries)

    @cached_property
    def desired_tables(self) -> DataFrame:
        """Desired tables derived from the current listings."""
        return build_descriptors(self.topics)

    @cached_property
    def entities(self) -> DataFrame:
        """In-scope entities from the current tag fetches."""
        return filter_cluster_entities(self.fetches.entries)

    def read_all(self) -> None:
        """Eagerly load the feeds required by the configured modes, in parallel."""
        loaders = [lambda: self.topics] if self.listing_modes else []
        loaders += [lambda: self.entities] if self.tagging_modes else []
        run_concurrently(self.inputs.spark, *loaders)

    def _current(
        self, table: str, decode: pages.Decoder, modes: Sequence[str]
    ) -> CurrentFeed:
        scopes = self.inputs.scopes(modes)
        feed = Feed(decode(pages.get_latest_pages(self.inputs.read(table), scopes)))
        return CurrentFeed(
            feed.pages, materialize(with_snapshot_status(scopes, feed.snapshots))
        )
