"""Node region lookup and one-hot encoding of regions as model inputs."""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, quoted
from faultcast.operators.joins import replicate_rows
from faultcast.schema import WINDOW_KEY
from faultcast.storage import materialize, store_with_metrics

UNKNOWN_REGION = "unknown"
INDICATOR_PREFIX = "region_"

# Above this many regions, a dataset stores only the region name, which the models map to an input index.
MAX_INDICATOR_COLUMNS = 1_000
# A model has weights for each region and must fit in a single task.
_MAX_REGIONS = 1_000_000

logger = logging.getLogger(__name__)


class RegionLookup:
    """Node-to-region lookup. Unlisted nodes get the unknown region, and a node's rows are repeated once per listing.

    Duplicate listings are counted rather than joined, so row replication can be deferred to the last step.
    """

    def __init__(self, sites: DataFrame):
        valid_sites = sites.filter("node_id IS NOT NULL").fillna(
            UNKNOWN_REGION, "region"
        )
        listing_counts = aggregate(
            valid_sites, ["node_id", "region"], {"n_listings": "count(*)"}
        )
        self._listings, (self._most,) = store_with_metrics(
            listing_counts, "coalesce(max(n_listings), 1)"
        )

    def warn_of_repeats(self) -> None:
        """Log the number of nodes listed more than once, since they get extra weight in training."""
        if (
            n_nodes := aggregate(self._listings, ["node_id"], {"n": "sum(n_listings)"})
            .filter("n > 1")
            .count()
        ):
            logger.warning(
                "nodes that the site list names more than once, and whose windows repeat: %d",
                n_nodes,
            )

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add ``region`` and ``n_listings``, returning each row once per distinct region of its node."""
        return df.join(self._listings, "node_id", "left").fillna(
            {"region": UNKNOWN_REGION, "n_listings": 1}
        )

    def once_per_listing(self, df: DataFrame) -> DataFrame:
        """Replicate each row ``n_listings`` times. Call after :meth:`with_region`."""
        keys = [name for name in (*WINDOW_KEY, "region") if name in df.columns]
        return replicate_rows(df, keys, "n_listings", self._most)


def get_distinct_regions(df: DataFrame) -> list[str]:
    """Return the sorted distinct regions. Each becomes a model input, so raise ``ValueError`` if there are too many."""
    regions = df.select("region").distinct().take(_MAX_REGIONS + 1)
    if len(regions) > _MAX_REGIONS:
        raise ValueError(
            f"more than {_MAX_REGIONS} regions: is the site list's region column right?"
        )
    return sorted(row.region for row in regions)


def _fold_case(text: str) -> str:
    return text.replace("İ", "I").upper().lower()


def get_indicator_names(regions: Sequence[str]) -> list[str]:
    """Return an indicator column name, such as ``region_us-east``, for each of the given distinct regions.

    Spark resolves column names case-insensitively, so ``region_North`` and ``region_north`` would collide. When
    regions differ only by case, their uppercase letters are percent-encoded, as in ``region_%4Eorth``. A percent
    sign that could be mistaken for an escape sequence is always encoded.
    """
    variant_counts = Counter(map(_fold_case, regions))

    def escape_region(region: str) -> str:
        escaped = re.sub("%(?=[0-9A-Fa-f]{2})", "%25", region)
        if variant_counts[_fold_case(region)] == 1:
            return escaped
        return "".join(
            char if char == _fold_case(char) else "%" + char.encode().hex("%").upper()
            for char in escaped
        )

    return [INDICATOR_PREFIX + escape_region(region) for region in regions]


def indicated_region(name: str) -> str:
    return unquote(name.removeprefix(INDICATOR_PREFIX))


def with_indicators(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named indicator columns, derived from ``region``."""
    return df.withColumns(
        {name: F.col("region") == indicated_region(name) for name in names}
    )


def region_from_indicators(df: DataFrame) -> Column:
    """Decode ``region`` from the one-hot indicator columns of a stored feature row."""
    names = [name for name in df.columns if name.startswith(INDICATOR_PREFIX)]
    region_exprs = [
        F.when(F.col(quoted(name)), indicated_region(name)) for name in names
    ]
    return F.coalesce(*region_exprs, F.lit(UNKNOWN_REGION))


def one_hot_encode_regions(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the region, its index among the sorted regions and its one-hot vector per sampled node and listing."""
    lookup = RegionLookup(sites)
    nodes = materialize(lookup.with_region(samples.select("node_id").distinct()))
    regions = nodes.selectExpr("sort_array(collect_set(region))").scalar()
    return (
        lookup.once_per_listing(nodes)
        .withColumn("regions", regions)
        .selectExpr(
            "node_id",
            "region",
            "int(array_position(regions, region) - 1) AS slot",
            f"concat('{INDICATOR_PREFIX}', region) AS feature",
            "transform(regions, other -> other = region) AS flags",
        )
    )
