"""Link tables (edge lists): key columns identifying a network, then ``source``, ``target`` and one or more weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tripstrata.functions.measures import has_route


def routes_to_links(routes: DataFrame) -> DataFrame:
    """Convert routes to links, dropping those with a null endpoint."""
    return routes.filter(has_route()).withColumnsRenamed(
        {"pu_location_id": "source", "do_location_id": "target"}
    )


def get_network_zones(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct zones in each network as ``location_id``."""
    return links.select(
        *keys, explode(array("source", "target")).alias("location_id")
    ).distinct()
