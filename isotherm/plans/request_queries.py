"""Queries over the tile request log and the layer configuration.

Requests are large (one row per viewer request, retries logged twice);
layers and palettes are small configuration tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import layers as ops
from isotherm.operators import sketches
from isotherm.sources.tables import read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_requests")


def _layers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "layers")


def _palettes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "palettes")


def attach_layer(spark: SparkSession, root: str) -> DataFrame:
    """Each request with its layer's kind, year bounds and sorted color scale."""
    return ops.attach_layer(_requests(spark, root), _layers(spark, root), _palettes(spark, root))


def clamp_years(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request for a known layer with its year moved into the layer's bounds."""
    return ops.clamp_years(_requests(spark, root), _layers(spark, root))


LAYER_ID_SQL = "lower(regexp_replace(layer, '^\\s+|\\s+$', '', 'g'))"

CLAMP_YEARS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, {LAYER_ID_SQL} AS layer_id, year FROM tile_requests)
SELECT r.request_id, r.layer_id, r.year,
       CASE WHEN r.year IS NULL THEN NULL WHEN r.year < l.min_year THEN l.min_year
            WHEN r.year > l.max_year THEN l.max_year ELSE r.year END AS year_shown
FROM r JOIN layers l ON l.layer = r.layer_id
"""


def tile_urls(spark: SparkSession, root: str) -> DataFrame:
    """URL pattern and tile URLs of every layer and year offered."""
    return ops.tile_urls(_layers(spark, root))


TILE_URLS_SQL = """
WITH ly AS (SELECT layer, CAST(y AS INTEGER) AS year FROM layers, range(min_year, max_year + 1) r(y)),
t AS (
  SELECT CAST(z.zoom AS INTEGER) AS zoom, CAST(a.x AS INTEGER) AS x, CAST(b.y AS INTEGER) AS y
  FROM range(4) z(zoom), range(8) a(x), range(8) b(y) WHERE a.x < pow(2, z.zoom) AND b.y < pow(2, z.zoom)
)
SELECT ly.layer, ly.year, t.zoom, t.x, t.y,
       printf('target/%s/%d/{z}/{x}-{y}.png', ly.layer, ly.year) AS pattern,
       printf('target/%s/%d/%d/%d-%d.png', ly.layer, ly.year, t.zoom, t.x, t.y) AS url
FROM ly, t
"""


def tile_captions(spark: SparkSession, root: str) -> DataFrame:
    """The caption of every layer and year offered."""
    return ops.tile_captions(_layers(spark, root))


TILE_CAPTIONS_SQL = """
SELECT layer, CAST(y AS INTEGER) AS year, upper(layer[1]) || layer[2:] || ' (' || CAST(y AS VARCHAR) || ')' AS caption
FROM layers, range(min_year, max_year + 1) r(y)
"""


def resolve_tile_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request resolved to a layer, a year in bounds, a URL and a caption."""
    return ops.resolve_requests(_requests(spark, root), _layers(spark, root))


RESOLVE_TILE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, {LAYER_ID_SQL} AS layer_id, year, zoom, x, y FROM tile_requests),
j AS (
  SELECT r.*, l.layer AS known, l.min_year, l.max_year,
         (l.layer IS NOT NULL AND r.year IS NOT NULL AND r.zoom BETWEEN 0 AND 3
          AND r.x BETWEEN 0 AND pow(2, r.zoom) - 1 AND r.y BETWEEN 0 AND pow(2, r.zoom) - 1) AS ok,
         CASE WHEN r.year < l.min_year THEN l.min_year WHEN r.year > l.max_year THEN l.max_year ELSE r.year END AS shown
  FROM r LEFT JOIN layers l ON l.layer = r.layer_id
)
SELECT request_id, layer_id,
       CASE WHEN ok THEN shown END AS year_shown,
       CASE WHEN ok THEN printf('target/%s/%d/%d/%d-%d.png', layer_id, shown, zoom, x, y) END AS url,
       CASE WHEN ok THEN upper(layer_id[1]) || layer_id[2:] || ' (' || CAST(shown AS VARCHAR) || ')' END AS caption,
       coalesce(ok, false) AS resolved
FROM j
"""


def tile_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The most requested pyramid tiles of each layer, ties included."""
    return ops.tile_popularity(_requests(spark, root), _layers(spark, root))


TILE_POPULARITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, {LAYER_ID_SQL} AS layer_id, year, zoom, x, y FROM tile_requests),
v AS (
  SELECT r.* FROM r JOIN layers l ON l.layer = r.layer_id
  WHERE r.year IS NOT NULL AND r.zoom BETWEEN 0 AND 3
    AND r.x BETWEEN 0 AND pow(2, r.zoom) - 1 AND r.y BETWEEN 0 AND pow(2, r.zoom) - 1
),
c AS (SELECT layer_id, zoom, x, y, count(*) AS requests FROM v GROUP BY 1, 2, 3, 4),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY layer_id ORDER BY requests DESC) AS INTEGER) AS rank FROM c)
SELECT layer_id, zoom, x, y, requests, rank FROM k WHERE rank <= 20
"""


def layer_legend(spark: SparkSession, root: str) -> DataFrame:
    """Each layer's palette stops in threshold order, colors as hex codes."""
    return ops.layer_legend(_layers(spark, root), _palettes(spark, root))


LAYER_LEGEND_SQL = """
SELECT l.layer, CAST(row_number() OVER (PARTITION BY l.layer ORDER BY p.threshold, p.stop_no) AS INTEGER) AS position,
       p.threshold, printf('#%02x%02x%02x', p.red, p.green, p.blue) AS hex
FROM layers l JOIN palettes p ON p.palette = l.palette
"""


def approx_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per UTC day and layer id."""
    return sketches.unique_clients(_requests(spark, root))


def approx_popular_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tiles taking at least 1 % of their layer's distinct requests."""
    return sketches.popular_tiles(_requests(spark, root))
