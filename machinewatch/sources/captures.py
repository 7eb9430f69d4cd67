"""Sensor captures: one text line per sample, position is the only order.

``capture_lines`` holds (capture_id, line_no, line).  A capture reader keeps
the lines of captures of one layout, drops header and blank lines, numbers
the remaining lines 0, 1, 2... per capture in line_no order (``sample_idx``)
and parses the channel columns.  A line whose channels are missing or not
plain decimal numbers keeps its position with null values and
``valid = false``.

Numbering is the only step that needs order, and one recording may hold a
large share of all lines.  Instead of one window over a whole capture,
lines are cut into blocks of ``BLOCK_LINES`` consecutive line numbers:

1. count the distinct line numbers of each (capture, block) with a bitmap
   that is combined before the shuffle, and turn the counts into per-block
   offsets with a window over the small block table;
2. rank lines inside their block - every task holds at most one block,
   whatever the capture's length - and add the block's offset.

Repeated copies of a (capture_id, line_no) count once.  A reader that needs
only the first samples keeps just the blocks that hold them, so later lines
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions.tokens import field, is_decimal, split_fields, strip_cr
from machinewatch.sources.tables import read_table

BLOCK_LINES = 1 << 15  # the positions that one of Spark's bitmaps holds

# Line layouts: layout name -> (separator, header lines, {channel: column}).
LAYOUTS = {
    "motor": ("\t", 1, {"vibration": 1, "outdoor_temp": 2, "indoor_temp": 3}),
    "press": ("\t", 1, {"pvdf1": 1, "pvdf2": 2, "pvdf3": 3}),
    "interleaved": (",", 4, {"pvdf1": 1, "pvdf2": 3, "pvdf3": 5, "pvdf4": 7, "pvdf5": 9}),
    "single": (",", 0, {"value": 1}),
}

# Class directories per layout and their class numbers.
MOTOR_CLASSES = {"normal": 0, "one_bolt": 1, "two_bolts": 2, "rag": 3}
PRESS_CLASSES = {"stop": 0, "punch": 1, "empty_punch": 2}
LAYOUT_CLASSES = {
    "motor": MOTOR_CLASSES,
    "press": PRESS_CLASSES,
    "interleaved": PRESS_CLASSES,
    "single": PRESS_CLASSES,
}


def rank_by_blocks(df: DataFrame, group: list[str], order: list[str], out: str,
                   block_lines: int = BLOCK_LINES, drop_repeats: bool = True) -> DataFrame:
    """0-based rank of each row inside ``group`` by ``order``, without
    putting a whole group in one task.

    The last ``order`` column must be numeric; rows are blocked by the other
    order columns and ``floor(last / block_lines)``.  Ranks are computed per
    block, block sizes are summed into offsets over the (small) block table,
    and the offset is added back.  With ``drop_repeats`` exact repeats of an
    order key (copies of one line) are kept once.
    """
    last = order[-1]
    blk_cols = [*group, *order[:-1], "__rb_blk"]
    blocked = df.withColumn("__rb_blk", F.floor(F.col(last) / F.lit(block_lines)))
    w = Window.partitionBy(*blk_cols).orderBy(last)
    ranked = blocked
    if drop_repeats:
        ranked = (ranked.withColumn("__rb_prev", F.lag(last).over(w))
                  .where(F.col("__rb_prev").isNull() | (F.col("__rb_prev") != F.col(last)))
                  .drop("__rb_prev"))
    ranked = ranked.withColumn("__rb_rank", F.row_number().over(w) - 1)
    counts = ranked.groupBy(*blk_cols).agg(F.count(F.lit(1)).alias("__rb_n"))
    wb = Window.partitionBy(*group).orderBy(*order[:-1], "__rb_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*blk_cols, F.coalesce(F.sum("__rb_n").over(wb), F.lit(0)).alias("__rb_off"))
    return (
        ranked.join(offsets, blk_cols)
        .withColumn(out, (F.col("__rb_off") + F.col("__rb_rank")).cast("long"))
        .drop("__rb_blk", "__rb_rank", "__rb_off")
    )


def _files_below(spark: SparkSession, folder: str, fmt: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """A reader's rows for all files below a folder, and a function that adds ``capture_id`` to a table with a column ``file``.

    Spark passes over most files and folders whose names start with a dot or an
    underscore, unless it is given their paths.  Such folders are therefore read
    beside the main one.  Such files are mounted under a plain name; only they,
    since listing a mounted local file starts a process.
    """
    fs, root, jvm = session.file_system(spark, folder)
    root = fs.makeQualified(root)
    length = len(root.toUri().getPath().rstrip("/")) + 1
    literal = lambda path: "".join("\\" + c if c in "*?[]{}\\" else c for c in path.toString().rstrip("/"))
    mounts = f"captures-{uuid4().hex}"
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").option("lineSep", "\n")
    pattern, paths, mounted = literal(root), [literal(root)], []
    while fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern + "/*")):
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern + "/{[._]*,*._COPYING_}")):
            path = status.getPath()
            if not jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName(path.getName()):
                continue
            if status.isDirectory():
                paths.append(literal(path))
            else:
                link = f"/{len(mounted)}"
                reader = reader.option(f"fs.viewfs.mounttable.{mounts}.link.{link}", path.toUri().toString())
                mounted.append((f"viewfs://{mounts}{link}", path.toUri().getPath()[length:]))
        pattern += "/*"
    names = spark.createDataFrame(mounted, "file string, name string")

    def with_capture_id(files: DataFrame) -> DataFrame:
        path = F.url_decode(F.replace(F.regexp_replace("file", "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
        return files.join(names, "file", "left").withColumn(
            "capture_id", F.coalesce("name", F.substring(path, length + 1, 1 << 30))).drop("name")

    return reader.load(paths + [file for file, _ in mounted]), with_capture_id


def list_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files at any depth below a folder: capture_id, class_dir, file_bytes.

    capture_id is the path below the folder and class_dir the name of the
    directory that holds the file, null for one that lies in the folder itself.
    Only the file system's listing is read.  Scans leave out files without
    bytes, so the names come from the scan's own list of files.
    """
    rows, with_capture_id = _files_below(spark, folder, "binaryFile")
    found = with_capture_id(spark.createDataFrame([(path,) for path in rows.inputFiles()], "file string")).drop("file")
    sizes = with_capture_id(rows.select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("file_bytes"))).drop("file")
    return found.join(sizes, "capture_id", "left").select(
        "capture_id", F.get(F.reverse(F.split("capture_id", "/")), F.lit(1)).alias("class_dir"),
        F.coalesce("file_bytes", F.lit(0)).alias("file_bytes"))


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """All text files at any depth below a folder as capture lines: capture_id, line_no, line.

    capture_id is the file's path below the folder, as written; any name will do.
    line_no is the line's position in its file from 0, blank lines counted.  Only
    a line feed ends a line.  A file without bytes gives no rows, and a byte order
    mark at the start of a file is not part of its text.

    Large files are read in parts by several tasks.  The lines are written once
    with their place in their part, since two scans may cut files differently.
    The number of lines in each part then gives the position at which the next
    one starts.
    """
    rows, with_capture_id = _files_below(spark, folder, "text")
    part = ["file", "start"]
    lines = session.staged(rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "file_lines")
    sizes = lines.groupBy(*part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*part, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    shifts = session.staged(with_capture_id(shifts), "file_parts")
    return lines.join(shifts, part).select("capture_id", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def number_lines(lines: DataFrame, first: int | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``sample_idx``: 0-based rank of each line by line_no in its capture.

    Exact copies of a (capture_id, line_no) are collapsed.  With ``first``
    only ranks below it are returned.  The table of needed blocks is then
    written first, so that the planner knows its size and, where it is small,
    filters the lines before their shuffle.
    """
    keys = ["capture_id", "__block"]
    blocked = lines.withColumn("__block", F.floor(F.col("line_no") / F.lit(block_lines)))
    sizes = blocked.groupBy(*keys).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.pmod("line_no", F.lit(block_lines)))).alias("__size"))
    before = Window.partitionBy("capture_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    if first is not None:
        path = session.new_run_path(lines.sparkSession, "line_blocks")
        offsets.where(F.col("__offset") < first).write.parquet(path)
        offsets = lines.sparkSession.read.schema(offsets.schema).parquet(path)
    in_block = Window.partitionBy(*keys).orderBy("line_no")
    ranked = (blocked.join(offsets, keys)
              .withColumn("__previous", F.lag("line_no").over(in_block))
              .where(F.col("__previous").isNull() | (F.col("__previous") != F.col("line_no")))
              .withColumn("sample_idx", (F.col("__offset") + F.row_number().over(in_block) - 1).cast("long"))
              .drop("__block", "__offset", "__previous"))
    return ranked if first is None else ranked.where(F.col("sample_idx") < first)


def data_lines(capture_lines: DataFrame, capture_files: DataFrame, layout: str) -> DataFrame:
    """Lines of the listed captures of one layout that are neither header nor blank."""
    listed = capture_files.where(F.col("layout") == layout).select("capture_id")
    return (
        capture_lines.join(listed, "capture_id", "left_semi")
        .where(F.col("line_no") >= LAYOUTS[layout][1])
        .where(strip_cr(F.col("line")) != "")
        .select("capture_id", "line_no", "line")
    )


def first_lines(capture_lines: DataFrame, capture_files: DataFrame, layout: str, first: int) -> DataFrame:
    """The ``first`` data lines of every listed capture of one layout, as they are."""
    return number_lines(data_lines(capture_lines, capture_files, layout), first).drop("sample_idx")


def read_capture(capture_lines: DataFrame, capture_files: DataFrame, layout: str,
                 first: int | None = None) -> DataFrame:
    """Sample rows of every listed capture with this layout, or only the
    ``first`` ones of each.

    Output: capture_id, sample_idx, line_no, one double per channel, valid.
    """
    sep, _, channels = LAYOUTS[layout]
    numbered = number_lines(data_lines(capture_lines, capture_files, layout), first)
    fields = split_fields(strip_cr(F.col("line")), sep)
    tokens = {name: field(fields, col) for name, col in channels.items()}
    ok = None
    for tok in tokens.values():
        ok = is_decimal(tok) if ok is None else (ok & is_decimal(tok))
    parsed = numbered.select(
        "capture_id", "sample_idx", "line_no",
        *[F.when(ok, F.trim(tok).try_cast("double")).alias(name) for name, tok in tokens.items()],
        ok.alias("valid"),
    )
    return parsed


def quarantined_lines(capture_lines: DataFrame, capture_files: DataFrame, layout: str) -> DataFrame:
    """Unusable data lines of one layout, with the line text and a reason."""
    sep, header, channels = LAYOUTS[layout]
    listed = capture_files.where(F.col("layout") == layout).select("capture_id")
    fields = split_fields(strip_cr(F.col("line")), sep)
    ok = None
    for col in channels.values():
        c = is_decimal(field(fields, col))
        ok = c if ok is None else ok & c
    return (
        capture_lines.join(listed, "capture_id", "left_semi")
        .where((F.col("line_no") >= header) & (strip_cr(F.col("line")) != "") & ~ok)
        .select("capture_id", "line_no", "line", F.lit("bad_channel").alias("reason"))
    )


def list_captures(capture_files: DataFrame) -> DataFrame:
    """Capture files with the class of their class directory.

    ``label`` is set only when ``class_dir`` equals a known class name of the
    file's layout exactly; other directories (capitalised, nested, unknown)
    are rejected.  ``files_in_class`` counts files per (layout, class_dir),
    rejected ones included.
    """
    label = F.when(F.lit(False), F.lit(None).cast("int"))
    for layout, classes in LAYOUT_CLASSES.items():
        for name, lab in classes.items():
            label = label.when((F.col("layout") == layout) & (F.col("class_dir") == name), F.lit(lab))
    # Per-class file counts are a partial aggregate joined back, not a
    # window, so a class with very many files never lands in one task.
    per_class = capture_files.groupBy("layout", "class_dir").agg(
        F.count(F.lit(1)).alias("files_in_class"))
    return capture_files.join(per_class, ["layout", "class_dir"]).select(
        "capture_id", "machine_id", "layout", "class_dir",
        label.cast("int").alias("label"),
        label.isNotNull().alias("accepted"),
        "files_in_class",
    )


def load_capture(spark: SparkSession, data_dir: str, layout: str, first: int | None = None) -> DataFrame:
    return read_capture(read_table(spark, data_dir, "capture_lines"),
                        read_table(spark, data_dir, "capture_files"), layout, first)


def validate_all_layouts(capture_lines: DataFrame, capture_files: DataFrame) -> DataFrame:
    """Sample positions and validity of every listed capture, all layouts at
    once: one scan of the lines and one numbering pass, with each line's
    header rule, separator and channel columns chosen by its layout.

    Output: capture_id, layout, sample_idx, line_no, line, valid.
    """
    listed = capture_files.where(F.col("layout").isin(*LAYOUTS)).select("capture_id", "layout")
    header = F.lit(0)
    for layout, (_, skip, _) in LAYOUTS.items():
        header = F.when(F.col("layout") == layout, F.lit(skip)).otherwise(header)
    lines = (
        capture_lines.join(listed, "capture_id")
        .where(F.col("line_no") >= header)
        .select("capture_id", "layout", "line_no", "line", strip_cr(F.col("line")).alias("__line"))
        .where(F.col("__line") != "")
    )
    numbered = number_lines(lines)
    valid = F.lit(False)
    for layout, (sep, _, channels) in LAYOUTS.items():
        fields = split_fields(F.col("__line"), sep)
        ok = None
        for col in channels.values():
            c = is_decimal(field(fields, col))
            ok = c if ok is None else ok & c
        valid = F.when(F.col("layout") == layout, ok).otherwise(valid)
    return numbered.select("capture_id", "layout", "sample_idx", "line_no", "line", valid.alias("valid"))
