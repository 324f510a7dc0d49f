"""Jobs over the object inventory (``bucket_objects``) and edge locations (``edge_locations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import inventory
from lakeworks.sources.tables import load


def prefix_listing(spark: SparkSession, data_dir: str, bucket: str = "site-content", prefix: str = "content/") -> DataFrame:
    """Direct children of a prefix in a bucket: sub-folders and objects."""
    return inventory.prefix_listing(load(spark, data_dir, "bucket_objects", ["bucket", "key", "size"]), bucket, prefix)


def object_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, file class, size in MiB and inline-preview flag of every object."""
    return inventory.classify(load(spark, data_dir, "bucket_objects", ["bucket", "key", "size"]))


def folder_size_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object count and bytes under every folder of every bucket, at all depths."""
    return inventory.folder_sizes(load(spark, data_dir, "bucket_objects", ["bucket", "key", "size"]))


def folder_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes added per folder and day, at all depths."""
    return inventory.folder_growth(load(spark, data_dir, "bucket_objects", ["bucket", "key", "size", "last_modified"]))


def tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge locations tagged as regional edge caches."""
    return inventory.regional_edge_caches(load(spark, data_dir, "edge_locations")).select("pop_id", "pin_name", "pin_description")


def region_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each regional edge cache to the most similar region name and return its code."""
    probes = tag_filter(spark, data_dir)
    regions = load(spark, data_dir, "geo_areas", ["name", "type", "code"]).where(F.col("type") == "Region")
    matched = inventory.fuzzy_match(probes, regions, "pin_name", "pin_description")
    codes = regions.select(F.col("name").alias("area_name"), F.col("code").alias("area_code"))
    return matched.join(codes, "area_name", "left").select("pop_id", "pin_name", "area_name", "area_code", "matched_on", "score")


# Reference SQL for DuckDB over tables registered under their names.
PREFIX_LISTING_SQL = """
WITH u AS (
  SELECT key, size, substr(key, length('content/') + 1) AS rest FROM bucket_objects
  WHERE bucket = 'site-content' AND starts_with(key, 'content/') AND key <> 'content/'
)
SELECT CASE WHEN strpos(rest, '/') > 0 THEN 'content/' || split_part(rest, '/', 1) || '/' ELSE key END AS child,
       strpos(rest, '/') > 0 AS is_folder, max(CASE WHEN strpos(rest, '/') = 0 THEN size END) AS size
FROM u GROUP BY 1, 2
"""

OBJECT_CLASSIFY_SQL = """
SELECT bucket, key, regexp_extract(key, '[^/]*$') AS name,
  CASE WHEN suffix(key, '/') THEN 'folder'
       WHEN suffix(key, '.json') OR suffix(key, '.py') OR suffix(key, '.yaml') OR suffix(key, '.yml') THEN 'code'
       WHEN suffix(key, '.zip') OR suffix(key, '.gz') OR suffix(key, '.tar') THEN 'archive'
       WHEN suffix(key, '.txt') THEN 'text'
       WHEN suffix(key, '.pdf') THEN 'pdf'
       WHEN suffix(key, '.csv') OR suffix(key, '.parquet') OR suffix(key, '.avro') THEN 'tabular'
       WHEN suffix(key, '.jpg') OR suffix(key, '.jpeg') OR suffix(key, '.png') OR suffix(key, '.gif') OR suffix(key, '.webp') OR suffix(key, '.bmp') THEN 'image'
       ELSE 'generic' END AS file_class,
  size / 1048576.0 AS size_mib,
  (suffix(key, '.json') OR suffix(key, '.yaml') OR suffix(key, '.yml') OR suffix(key, '.ini') OR suffix(key, '.config')
   OR suffix(key, '.py') OR suffix(key, '.js') OR suffix(key, '.sh') OR suffix(key, '.java') OR suffix(key, '.rb')
   OR suffix(key, '.txt')) AND size < 2097152 AS previewable
FROM bucket_objects
"""

FOLDER_SIZE_SQL = """
WITH f AS (
  SELECT bucket, key, size, '' AS folder FROM bucket_objects
  UNION ALL
  SELECT bucket, key, size, array_to_string(list_slice(string_split(key, '/'), 1, i), '/') || '/' AS folder
  FROM bucket_objects, range(1, len(string_split(key, '/'))) t(i)
)
SELECT bucket, folder, CAST(count(*) FILTER (WHERE folder <> key) AS BIGINT) AS objects,
       CAST(coalesce(sum(size) FILTER (WHERE folder <> key), 0) AS BIGINT) AS bytes
FROM f GROUP BY bucket, folder
"""

FOLDER_GROWTH_SQL = """
WITH f AS (
  SELECT bucket, key, size, last_modified, '' AS folder FROM bucket_objects
  UNION ALL
  SELECT bucket, key, size, last_modified, array_to_string(list_slice(string_split(key, '/'), 1, i), '/') || '/' AS folder
  FROM bucket_objects, range(1, len(string_split(key, '/'))) t(i)
)
SELECT bucket, folder, CAST(last_modified AS DATE) AS day, count(*) AS objects_added, CAST(sum(size) AS BIGINT) AS bytes_added
FROM f WHERE folder <> key GROUP BY ALL
"""

TAG_FILTER_SQL = """
SELECT pop_id, pin_name, pin_description FROM edge_locations
WHERE coalesce(len(list_filter(tags, lambda t: suffix(t.id, '#regional-edge-caches'))) > 0, false)
"""
