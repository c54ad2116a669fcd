"""Bringing the destinations of downloads back in line with their sources.

What a download should have written is compared with the files found at its
destination, range by range, so that a large file is read by many tasks. Only
missing and damaged files are written again. Files that don't belong there are
moved to a quarantine folder, never deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.functions import naming, urls
from blobshift.operators import inventory, requests
from blobshift.operators.ranges import slice_bytes, split_ranges
from blobshift.operators.verify import found_under, root_depths
from blobshift.plans.transfers import _attach_content, _run_id, _with_source, check_dirs
from blobshift.settings import new_run_dir
from blobshift.sinks import files as sink
from blobshift.sinks.store import Store, apart_from_folders, public_url
from blobshift.sources.files import list_under
from blobshift.sources.tables import Tables

FILE = ["request_id", "out_url"]


@dataclass
class Expected:
    """``files`` (request_id, out_url, length) that downloads should have written, and the ``ranges`` of objects that they
    consist of: (request_id, out_url, write_offset, part_size) from ``part_start`` of (bucket, src_key)."""

    files: DataFrame
    ranges: DataFrame


def expected_files(classified: DataFrame, current: DataFrame, object_bytes: DataFrame, depths=None) -> Expected:
    """What the download modes write for these requests. Those that the modes refuse have no rows."""
    kept = ["request_id", "concat", "bucket", "part_size"]
    single = _with_source(classified.where("source_kind = 'file'"), object_bytes).where("__reason is null")
    single = single.select(*kept, "fs_url", F.col("key").alias("src_key"), F.col("__len").alias("size"),
                           F.lit(0).cast("long").alias("offset"), F.lit(None).cast("string").alias("rel_name"))
    dirs = check_dirs(classified.where("source_kind = 'dir'"), current, object_bytes, F.col("concat"), depths)
    objects = apart_from_folders(requests.dir_objects(dirs.where("__reason is null"), current, depths), "rel_name")
    objects = objects.select(*kept, "fs_url", F.col("obj_key").alias("src_key"), "size", "offset", "rel_name")
    sources = single.unionByName(objects).withColumn("root", urls.strip_trailing_slash(F.col("fs_url"))).checkpoint(eager=True)

    cut = F.col("rel_name").isNull() & ~F.col("concat")
    inside = lambda name: F.concat("root", F.lit("/"), name)
    whole_url = F.when(F.col("concat"), F.col("root")).otherwise(inside(F.col("rel_name")))
    ranges = split_ranges(sources, F.col("size"), F.col("part_size")).select(
        "request_id", "bucket", "src_key", "part_start", "part_size",
        F.when(cut, inside(naming.part_name(F.col("part_index")))).otherwise(whole_url).alias("out_url"),
        F.when(cut, 0).when(F.col("concat"), F.col("offset") + F.col("part_start")).otherwise(F.col("part_start")).alias("write_offset"),
    )
    whole = sources.where(~cut).select("request_id", whole_url.alias("out_url"), "size")
    parts = ranges.join(sources.where(cut).select("request_id"), "request_id", "left_semi").select(*FILE, F.col("part_size").alias("size"))
    markers = sources.where(~F.col("concat")).select("request_id", inside(F.lit("_SUCCESS")).alias("out_url"), F.lit(0).alias("size")).distinct()
    files = whole.unionByName(parts).unionByName(markers).groupBy(*FILE).agg(F.sum("size").alias("length"))
    return Expected(files, ranges)


def repair(downloads: DataFrame, expected: Expected, object_bytes: DataFrame, store: Store) -> DataFrame:
    """Write what is missing or damaged at the ``downloads``' destinations in ``store``, and set aside what doesn't belong.

    Returns (request_id, path, action, length, md5): ``kept``, ``replaced``, ``copied`` or ``set_aside``, or ``failed``
    where the filesystem refused. Repeated on its own result it only keeps. Unexpected files whose name starts
    with '.' or that lie under a '_temporary' folder belong to others and stay. Success markers are written last.
    """
    run = _run_id()
    roots = downloads.join(expected.files, "request_id", "left_semi").select(
        "request_id", urls.strip_trailing_slash(F.col("fs_url")).alias("url")
    )
    path = F.when(F.col("rel") == "", F.col("url")).otherwise(F.concat("url", F.lit("/"), "rel"))
    found = list_under(roots, store).select("request_id", path.alias("path"), F.col("size").alias("found"), "rel").checkpoint(eager=True)
    files = expected.files.withColumn("path", public_url(F.col("out_url"))).join(found.drop("rel"), ["request_id", "path"], "left")
    files = files.checkpoint(eager=True)

    # files of the right length are compared range by range
    same = expected.ranges.join(files.where("found = length").select(*FILE), FILE)
    source = ["bucket", "src_key", "part_start", "part_size"]
    wanted = _attach_content(same.select(*source).distinct(), object_bytes, "src_key").select(
        *source, F.md5(slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size"))).alias("wanted")
    )
    there = sink.range_digests(same, store)
    compared = same.join(there, [*FILE, "write_offset", "part_size"]).join(wanted, source)
    damaged = compared.where(~F.col("md5").eqNullSafe(F.col("wanted"))).select(*FILE).distinct().withColumn("damaged", F.lit(True))
    action = (
        F.when(F.col("found").isNull(), "copied")
        .when(F.col("damaged") | (F.col("found") != F.col("length")), "replaced")
        .otherwise("kept")
    )
    decided = files.join(damaged, FILE, "left").select(*FILE, "path", "length", action.alias("action")).checkpoint(eager=True)

    others = naming.name_of(F.col("path")).startswith(".") | F.concat(F.lit("/"), "rel").contains("/_temporary/")
    aside = found.where(~others).join(decided, ["request_id", "path"], "left_anti").select(
        "request_id", F.col("path").alias("out_url"),
        F.concat(F.lit(f"quarantine://{run}/"), F.regexp_replace("path", "://", "/")).alias("aside_url"),
    )
    moved = sink.set_aside(aside, store).checkpoint(eager=True)

    area = F.concat(F.lit(f"staging://repair-{run}/"), F.col("request_id").cast("string")).alias("staging_url")
    todo = decided.where("action != 'kept'").select(*FILE, "length", area).withColumn(
        "staged_url", F.when(F.col("length") > 0, F.concat("staging_url", F.lit("/"), F.md5("out_url")))
    ).checkpoint(eager=True)
    plan = _attach_content(expected.ranges.join(todo, FILE), object_bytes, "src_key").select(
        *FILE, "staged_url", "write_offset",
        slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    errors = [moved, sink.write_ranges(plan, store).checkpoint(eager=True)]
    marker = F.col("out_url").endswith("/_SUCCESS") & (F.col("length") == 0)
    for last in (False, True):
        failed = errors[0].unionByName(errors[1].select(*moved.columns)).where("error is not null")
        ready = todo.where(marker == last).join(failed, ["request_id"] if last else FILE, "left_anti")
        placed = sink.publish(ready, store, overwrite=True, report=True, inside_folders=True).checkpoint(eager=True)
        errors[0] = errors[0].unionByName(placed)
    sink.remove_staging(todo.select("request_id", "staging_url"), store)

    failed = errors[0].unionByName(errors[1].select(*moved.columns)).where("error is not null").select(
        "request_id", public_url(F.col("out_url")).alias("path"), F.lit("failed").alias("failed")
    ).distinct()
    after = sink.read_back(decided.select("request_id", F.col("path").alias("out_url")), store).withColumnRenamed("out_url", "path")
    repaired = decided.select("request_id", "path", "action").join(after, ["request_id", "path"])
    gone = moved.select("request_id", F.col("out_url").alias("path"), F.lit("set_aside").alias("action"))
    return repaired.unionByName(gone, allowMissingColumns=True).join(failed, ["request_id", "path"], "left").select(
        "request_id", "path", F.coalesce("failed", "action").alias("action"), "length", "md5"
    )


def lay_out(downloads: DataFrame, staged: DataFrame, store: Store) -> None:
    """Write the files of a filesystem snapshot that lie at or under each download's destination into ``store``."""
    roots = downloads.select("request_id", urls.strip_trailing_slash(F.col("fs_url")).alias("root"))
    under = found_under(roots, staged, "root", root_depths(downloads)).select("request_id", "path")
    at = roots.select("request_id", F.col("root").alias("path")).join(staged.select("path"), "path")
    names = apart_from_folders(under.unionByName(at).withColumn("out_url", F.col("path")), "out_url")
    files = names.join(staged.select("path", "content"), "path")
    sink.run(sink.write_ranges(files.select(
        *FILE, F.col("out_url").alias("staged_url"), F.lit(0).cast("long").alias("write_offset"), F.col("content").alias("data")
    ), store))


def repair_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the destinations of all accepted downloads, each in its own copy of the filesystem snapshot."""
    t = Tables(spark, tables_dir)
    store = Store(new_run_dir(spark, "repair-downloads", mounted=True), per_request=True)
    downloads = requests.accepted_downloads(requests.route(t.transfer_requests)).checkpoint(eager=True)
    current = inventory.current_objects(t.object_listing, ("size",), history=False)
    depths = requests.requested_depths(downloads)
    expected = expected_files(requests.classify_sources(downloads, current, depths), current, t.object_bytes, depths)
    accepted = downloads.join(expected.files, "request_id", "left_semi")
    lay_out(accepted, t.staged_files, store)
    return repair(accepted, expected, t.object_bytes, store)
