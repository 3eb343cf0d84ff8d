"""Exact nearest-neighbour search over combined text and nutrition features.

All products share the nutrition features, so an inverted index would pair every seed with every
product. Instead, the catalog is sorted by nutrition and split into cells of roughly equal row count,
which form the leaves of a tree. Each cell bounds both parts of its vectors: the text by the maximum
weight of each term, and the rest by a bounding box over their outlines. An ``outline`` is a unit vector
reduced to its nutrition components and the norm of its text component.

Each seed gets an initial top-k from nearby cells. A branch-and-bound search then traverses the tree
top-down, probing only cells that could improve it. A "form" is a distinct query in a ``RequestBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from larder.functions.arrays import array_literal, l2_normalize
from larder.functions.numbers import quantize_score
from larder.operators.related import same_category
from larder.operators.seeds import rank_excluding_seed, seed_batch
from larder.operators.vectors import ServingModel
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_sized
from larder.scale.meetings import Tiles, meet_in_tasks
from larder.scale.settings import CELL_ROWS, TASK_ROWS, get_pair_budget, tasks_for
from larder.scale.tiles import VECTOR_COLUMNS, nearest_over_tiles, cosine_upper_bounds
from larder.scale.workspace import checkpoint, ship_package

# Number of child cells per parent cell.
_BRANCHING_FACTOR = 32
# Products scanned on each side of a seed, per requested result, to build its initial top-k.
_NEIGHBOURS_PER_RESULT = 20
_NUM_DIMENSIONS = len(ServingModel.NUMBERS)
_Z_ORDER_BITS = 8
_CELL_NUMBER_BYTES = 32
# A cell visit is just a cell ID, so a task can hold this many times more visits than vectors.
_VISITS_PER_VECTOR = 8
# Number of cell visits a task buffers before flushing them as lists.
_HELD_VISITS = 2_000_000
# Allow for floating-point error: an upper bound and a score sum the same terms in different orders.
_ROUNDING_TOLERANCE = 1e-12
_NO_THRESHOLD = -(2**62)
_VECTOR_COLUMNS = (*VECTOR_COLUMNS, "z_scores")
_SORT_COLUMNS = ("curve", "copy_key", "code")
_PROBE_SCHEMA = "form_id long, region int, blocks array<long>"
_CELL_SCHEMA = """cell long, code string, low array<double>, high array<double>,
    term_indices array<int>, term_weights array<double>"""


def content_similar(
    seeds: DataFrame, products: DataFrame, model: ServingModel | None
) -> DataFrame:
    """Return each seed's nearest neighbours under the serving model, excluding itself, with their ``similarity``.

    Without a model, fall back to products in the seed's category, with a null similarity.
    """
    if model is None:
        return same_category(seeds, products).withColumn(
            "similarity", lit(None).cast("double")
        )
    return ContentIndex.build(products, model).nearest(seeds)


@dataclass(frozen=True)
class ContentIndex:
    """Tree index of product ``vectors``, each in a leaf (level 0) cell, and the ``cells`` of all ``levels``."""

    vectors: DataFrame
    cells: DataFrame
    levels: int
    cell_count: int
    cell_rows: int
    term_count: int

    @classmethod
    def build(
        cls, products: DataFrame, model: ServingModel, product_count: int | None = None
    ) -> ContentIndex:
        """Index the products' serving vectors. Triggers a count unless ``product_count`` is given."""
        ship_package(products.sparkSession)
        num_tasks = tasks_for(products, product_count or products.count())
        cell_rows = CELL_ROWS.of(products)
        features = _with_z_order(
            model.transform(_partition_by_nutrition(products, model, num_tasks)),
            F.size("term_indices") > 0,
        )
        features = features.withColumn("copy_key", xxhash64(*_VECTOR_COLUMNS))
        # No cell spans two partitions, so leaf cells can be aggregated without a shuffle.
        vectors, row_number_bound = _with_row_numbers(
            features.sortWithinPartitions(*_SORT_COLUMNS), cell_rows
        )
        vectors = vectors.select(
            "code",
            *_VECTOR_COLUMNS,
            "outline",
            "copy_key",
            expr(f"number div {cell_rows}").alias("cell"),
        )

        cell_count = max(-(-row_number_bound // cell_rows), 1)
        points = vectors.withColumns({"low": col("outline"), "high": col("outline")})
        levels = [checkpoint(_merge_cell_summaries(points))]
        while cell_count > _BRANCHING_FACTOR ** len(levels):
            partials = _merge_cell_summaries(
                levels[-1].withColumn("cell", expr(f"cell div {_BRANCHING_FACTOR}"))
            )
            # A cell stores the terms of all its products, so the upper levels also need to be spread across tasks.
            num_tasks = min(
                num_tasks, -(-cell_count // _BRANCHING_FACTOR ** len(levels))
            )
            levels.append(
                checkpoint(
                    _merge_cell_summaries(
                        partials.repartition(num_tasks, "cell").sortWithinPartitions(
                            "cell"
                        )
                    )
                )
            )
        cells = reduce(
            DataFrame.union,
            (
                cells.withColumn("level", lit(level))
                for level, cells in enumerate(levels)
            ),
        )
        return cls(
            vectors, cells, len(levels), cell_count, cell_rows, len(model.text.terms)
        )

    def nearest(self, seeds: DataFrame) -> DataFrame:
        """Return each indexed seed's nearest neighbours, excluding itself, with their ``similarity``."""
        return self.search(self.look_up(seeds))

    def look_up(self, seeds: DataFrame) -> RequestBatch:
        """Return a batch of the indexed seeds and their vectors, scanning the index once."""
        fields = {name: col(name) for name in (*_VECTOR_COLUMNS, "outline", "copy_key")}
        return seed_batch(seeds, self.vectors, fields, {}, checkpoint)

    def search(self, batch: RequestBatch) -> DataFrame:
        """Run the :meth:`nearest` search on a batch returned by :meth:`look_up`."""
        ship_package(self.vectors.sparkSession)
        order = [quantize_score("score").desc(), "code"]
        seed_keys = batch.forms.select("copy_key")
        cell_lookup = self.vectors.select("copy_key", "cell")
        matching_cells = join_sized(
            cell_lookup, seed_keys, ["copy_key"], batch.form_count * _CELL_NUMBER_BYTES
        )
        seed_cells = matching_cells.groupBy("copy_key").agg(F.min("cell").alias("home"))
        seed_cell = col("home")
        radius = ceil(col("max_results") * _NEIGHBOURS_PER_RESULT / self.cell_rows)
        first = greatest(seed_cell - radius, lit(0))
        last = least(seed_cell + radius, lit(self.cell_count))
        forms = checkpoint(
            batch.forms.join(seed_cells, "copy_key").withColumns(
                {"first": first, "last": last}
            )
        )
        form_bytes = 2 * batch.total_bytes

        def build_probes(cells: Column, level: int) -> DataFrame:
            visits = forms.select("form_id", explode(cells).alias("cell"))
            return visits.groupBy("form_id", self._region(level)).agg(
                collect_list("cell").alias("blocks")
            )

        initial_probes = build_probes(sequence("first", "last"), 0)
        without_thresholds = forms.withColumn("bar", lit(_NO_THRESHOLD))
        initial_top_k = checkpoint(
            batch.rank(
                self._scored(initial_probes, without_thresholds, form_bytes), order
            )
        )
        thresholds = initial_top_k.filter("rank = max_results").select(
            "form_id", quantize_score("score").alias("bar"), "code"
        )
        with_thresholds = checkpoint(
            forms.join(thresholds, "form_id", "left").fillna(
                {"bar": _NO_THRESHOLD, "code": ""}
            )
        )
        queries = with_thresholds.select(
            "form_id", "bar", "code", "first", "last", "outline", *VECTOR_COLUMNS
        )
        # Skip a level when scanning every cell of the level below is cheaper than planning another step.
        levels = self.levels
        while levels > 1 and batch.form_count * self._cells_at(
            levels - 2
        ) <= get_pair_budget(forms):
            levels -= 1
        probes = build_probes(
            array_literal(range(self._cells_at(levels)), "long"), levels
        )
        for level in reversed(range(levels)):
            probes = self._descend(probes, queries, form_bytes, level)

        ranked = batch.rank(
            self._scored(probes, with_thresholds, form_bytes).unionByName(
                initial_top_k.drop("rank")
            ),
            order,
        )
        return rank_excluding_seed(batch, ranked, col("score").alias("similarity"))

    def _cells_at(self, level: int) -> int:
        return -(-self.cell_count // _BRANCHING_FACTOR**level)

    @property
    def _regions(self) -> int:
        return tasks_for(self.vectors, self.cell_count * self.cell_rows)

    def _region(self, level: int) -> Column:
        return expr(f"int(cell * {self._regions} div {self._cells_at(level)})").alias(
            "region"
        )

    def _descend(
        self, probes: DataFrame, forms: DataFrame, form_bytes: int, level: int
    ) -> DataFrame:
        """Expand the parent level's probes into probes of this level's cells that could improve the top-k."""
        cell = col("cell")
        span = _BRANCHING_FACTOR**level
        children = (
            self.cells.filter(col("level") == level)
            .withColumns(
                {"child": cell, "first": cell * span, "last": (cell + 1) * span - 1}
            )
            .withColumn("cell", expr(f"cell div {_BRANCHING_FACTOR}"))
        )
        process_tiles = partial(
            _generate_region_probes,
            regions=self._regions,
            cell_count=self._cells_at(level),
        )
        return self._cell_by_cell(
            probes, forms, form_bytes, children, level + 1, process_tiles, _PROBE_SCHEMA
        )

    def _scored(
        self, probes: DataFrame, forms: DataFrame, form_bytes: int
    ) -> DataFrame:
        """Return each query's top products in its probed leaf cells whose ``score`` meets the ``bar`` threshold."""
        nutrition_indices = array_literal(
            range(self.term_count, self.term_count + _NUM_DIMENSIONS), "int"
        )
        full_vector = concat("term_indices", nutrition_indices).alias(
            VECTOR_COLUMNS[0]
        ), concat("term_weights", "z_scores").alias(VECTOR_COLUMNS[1])
        queries = forms.select("form_id", "max_results", "bar", *full_vector)
        candidates = self.vectors.select("cell", "code", *full_vector)
        schema = "form_id long, max_results long, bar long, code string, score double"
        top_matches = self._cell_by_cell(
            probes, queries, form_bytes, candidates, 0, nearest_over_tiles, schema
        )
        return top_matches.filter(quantize_score("score") >= col("bar")).drop("bar")

    def _cell_by_cell(
        self,
        probes: DataFrame,
        forms: DataFrame,
        form_bytes: int,
        cell_contents: DataFrame,
        level: int,
        process_tiles: Callable[[Tiles], Iterable[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Co-partition queries with the contents of the cells they probe at this level, and apply ``process_tiles``.

        Each task handles one region of adjacent cells. A probe routes a query to a region and lists the cells to
        visit in ``blocks``. To handle skew, a hot region is replicated for each shard of its queries.
        """
        probes = checkpoint(probes)
        region = self._region(level)
        load = greatest(count("*"), F.sum(F.size("blocks")) / _VISITS_PER_VECTOR)
        shard_counts = dict(
            probes.groupBy("region").agg(ceil(load / TASK_ROWS.of(probes))).collect()
        )
        task_offsets = [
            0,
            *accumulate(
                shard_counts.get(i, 0) for i in range(max(shard_counts, default=0) + 1)
            ),
        ]
        start, end = (
            get(array_literal(task_offsets, "int"), col("region") + step)
            for step in (0, 1)
        )

        queries = join_sized(probes, forms, ["form_id"], form_bytes)
        queries = queries.withColumn(
            "task", start + pmod(xxhash64("form_id"), end - start)
        ).drop("region")
        probed_cells = probes.select(explode("blocks").alias("cell")).distinct()
        replicated = (
            join_sized(
                cell_contents,
                probed_cells,
                ["cell"],
                self.cell_count * _CELL_NUMBER_BYTES,
            )
            .select("*", region, array("cell").alias("blocks"))
            .withColumn("task", explode(sequence(start, end - 1)))
            .drop("region", "cell")
        )
        return meet_in_tasks(
            queries, replicated, task_offsets[-1], process_tiles, schema
        )


def _partition_by_nutrition(
    products: DataFrame, model: ServingModel, num_partitions: int
) -> DataFrame:
    """Range-partition the model's input columns by Z-order key. They are cheaper to shuffle than the vectors.

    Vectors are not yet available, so every product is assumed to have text. Placement never affects search results.
    """
    text_fields = model.text.settings.fields
    keyed = _with_z_order(products.withColumn("z_scores", model.z_scores()), lit(True))
    model_inputs = keyed.select("code", *text_fields, *model.NUMBERS, "curve")
    return model_inputs.repartitionByRange(
        num_partitions, "curve", xxhash64(*text_fields), "code"
    )


def _with_z_order(rows: DataFrame, has_text: Column) -> DataFrame:
    """Add the ``outline`` and its Z-order key, ``curve``, to rows that have ``z_scores``."""
    outline = l2_normalize(array_append("z_scores", has_text.cast("double")))
    return rows.withColumn("outline", outline).withColumn("curve", _z_order_key())


def _z_order_key() -> Column:
    """Compute the Z-order key of ``outline``, which clusters products with similar nutrition."""
    buckets = [
        f"bigint(least((outline[{axis}] + 1) / 2, 0.999999D) * {2**_Z_ORDER_BITS})"
        for axis in range(_NUM_DIMENSIONS)
    ]
    bit_positions = (
        (bucket, bit, bit * _NUM_DIMENSIONS + axis)
        for axis, bucket in enumerate(buckets)
        for bit in range(_Z_ORDER_BITS)
    )
    return expr(
        " + ".join(
            f"shiftleft(bigint(getbit({bucket}, {bit})), {position})"
            for bucket, bit, position in bit_positions
        )
    )


def _with_row_numbers(sorted_rows: DataFrame, alignment: int) -> tuple[DataFrame, int]:
    """Return the sorted rows with an increasing ``number`` column, and its exclusive upper bound.

    Each partition starts at a multiple of ``alignment``. Only per-partition statistics are collected to the driver.
    """
    rows = checkpoint(
        sorted_rows.withColumns(
            {"chunk": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        rows.groupBy("chunk").agg(F.min("id"), count("*")).collect()
    )
    starts = [
        0,
        *accumulate(
            -(-size // alignment) * alignment for _, _, size in partition_stats
        ),
    ]
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offset_array = array_literal(
        (offsets.get(partition) for partition in range(max(offsets, default=0) + 1)),
        "long",
    )
    return rows.withColumn("number", col("id") + get(offset_array, "chunk")), starts[-1]


def _merge_cell_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate consecutive rows of each ``cell`` to a min code, bounding box and max term weights, without a shuffle."""

    def merge_cell(cell: pa.Table) -> pa.Table:
        terms, weights = (
            np.asarray(pc.list_flatten(cell[name])) for name in VECTOR_COLUMNS
        )
        max_weights = np.zeros(terms.max(initial=0) + 1)
        np.maximum.at(max_weights, terms, weights)
        bounding_box = {
            "low": [_to_matrix(cell, "low").min(0)],
            "high": [_to_matrix(cell, "high").max(0)],
        }
        term_bounds = dict(
            zip(
                VECTOR_COLUMNS,
                (
                    [np.flatnonzero(max_weights).astype(np.int32)],
                    [max_weights[max_weights > 0]],
                ),
            )
        )
        return pa.table(
            {
                "cell": cell["cell"][:1],
                "code": [pc.min(cell["code"])],
                **bounding_box,
                **term_bounds,
            }
        )

    def split_by_cell(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["cell"].to_numpy(), prepend=-1))
        return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            cell_slice for batch in batches for cell_slice in split_by_cell(batch)
        )
        for _, cell_slices in groupby(
            slices, lambda cell_slice: cell_slice["cell"][0].as_py()
        ):
            yield from merge_cell(pa.Table.from_batches(cell_slices)).to_batches()

    return summaries.select("cell", "code", "low", "high", *VECTOR_COLUMNS).mapInArrow(
        merge_partition, _CELL_SCHEMA
    )


def _generate_region_probes(
    tiles: Tiles, regions: int, cell_count: int
) -> Iterator[pa.Table]:
    """Yield each query's candidate cells, grouped into lists by region.

    The number of visits scales with queries times cells, so grouping here saves Spark from sorting a row per visit.
    """

    def group_by_region(visits: pa.Table) -> pa.Table:
        region = pa.array(visits["cell"].to_numpy() * regions // cell_count, pa.int32())
        grouped = visits.append_column("region", region).group_by(
            ["form_id", "region"], use_threads=False
        )
        return grouped.aggregate([("cell", "list")]).rename_columns(
            ["form_id", "region", "blocks"]
        )

    buffer, buffered_rows = [], 0
    for visits in starmap(_promising, tiles):
        buffer.append(visits)
        buffered_rows += len(visits)
        if buffered_rows > _HELD_VISITS:
            yield group_by_region(pa.concat_tables(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield group_by_region(pa.concat_tables(buffer))


def _promising(forms: pa.Table, cells: pa.Table) -> pa.Table:
    """Return (query, unscanned cell) pairs whose upper bound exceeds the threshold, or ties it with a lower code.

    Once a query outline's text component is scaled by the cell's best possible text match, its dot product with
    a product's outline is at least their cosine similarity. That dot product is in turn bounded using both the
    best corner of the bounding box and the distance to the box.
    """
    outlines = np.repeat(_to_matrix(forms, "outline")[:, None], len(cells), axis=1)
    outlines[..., -1] *= cosine_upper_bounds(forms, cells)
    low = _to_matrix(cells, "low")
    high = _to_matrix(cells, "high")
    corner_bound = np.maximum(outlines * low, outlines * high).sum(2)
    distance_bound = (
        1 + (outlines**2).sum(2) - ((outlines - outlines.clip(low, high)) ** 2).sum(2)
    ) / 2
    upper_bounds = np.floor(
        (np.minimum(corner_bound, distance_bound) + _ROUNDING_TOLERANCE) * 1e9 + 0.5
    )
    loses_tiebreak = cells["code"].to_numpy() > forms["code"].to_numpy()[:, None]
    first, last, threshold = (
        forms[name].to_numpy()[:, None] for name in ("first", "last", "bar")
    )
    is_unscanned = (cells["first"].to_numpy() < first) | (
        cells["last"].to_numpy() > last
    )
    form_indices, cell_indices = np.nonzero(
        is_unscanned & (upper_bounds >= threshold + loses_tiebreak)
    )
    return pa.table(
        {
            "form_id": forms["form_id"].take(form_indices),
            "cell": cells["child"].take(cell_indices),
        }
    )


def _to_matrix(rows: pa.Table, column: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows[column])).reshape(
        len(rows), _NUM_DIMENSIONS + 1
    )
