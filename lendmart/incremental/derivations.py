"""Definitions of incrementally maintained gold tables, built with the same transformations as a full run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendmart.catalog import CLICKSTREAM, CUSTOMER_SOURCES, LOANS, Source
from lendmart.features.lookup import SPINE_KEY, attach_features, attach_snapshot
from lendmart.features.views import APPLICATION_KEY, build_feature_views
from lendmart.incremental.feeds import ApplicationFeed, Feed, SilverFeed
from lendmart.labels.rule import LABEL_KEY
from lendmart.labels.summary import summarize_loans


@dataclass(frozen=True)
class Derivation:
    """Defines how a gold table is derived from its ``feeds``. ``build`` receives their current rows by feed name.

    ``owner`` is the entity key column (loan or customer). An entity's gold rows depend only on its own feed rows. The
    table is partitioned by the ``period`` (day, week or month) of the ``start_date`` column, whose value must be the
    ``loan_start_date`` of a row in the first feed.
    """

    name: str
    feeds: Sequence[Feed]
    owner: str
    key: Sequence[str]
    start_date: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    period: str = "week"

    @property
    def sources(self) -> list[Source]:
        return [feed.source for feed in self.feeds]


def _build_labels(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return summarize_loans(feeds["loans"]).select(
        *LABEL_KEY, "max_overdue", "num_overdue_payments", "default_flag"
    )


def _build_features(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return attach_features(
        feeds["applications"].select(APPLICATION_KEY), build_feature_views(feeds)
    )


def _build_activity_matches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    spine = feeds["applications"].select(APPLICATION_KEY).toDF(*SPINE_KEY)
    return attach_snapshot(spine, feeds["clickstream"], CLICKSTREAM)


LABELS = Derivation(
    "labels",
    feeds=[
        SilverFeed(
            LOANS, [*APPLICATION_KEY, "installment_num", "loan_amt", "overdue_amt"]
        )
    ],
    owner="loan_id",
    key=LABEL_KEY,
    start_date="loan_start_date",
    build=_build_labels,
)
FEATURES = Derivation(
    "feature_store",
    feeds=[ApplicationFeed(), *map(SilverFeed, CUSTOMER_SOURCES)],
    owner="customer_id",
    key=APPLICATION_KEY,
    start_date="loan_start_date",
    build=_build_features,
)
ACTIVITY_MATCHES = Derivation(
    "activity_matches",
    feeds=[ApplicationFeed(), SilverFeed(CLICKSTREAM)],
    owner="customer_id",
    key=SPINE_KEY,
    start_date="application_date",
    build=_build_activity_matches,
)
