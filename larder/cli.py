"""The command line: one command for each whole job, and ``query`` for the ready-made queries."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.operators import browse, recipes, search
from larder.operators.cleaning import TARGET_MARKETS
from larder.operators.tfidf import english_stop_words, stop_word_list
from larder.operators.views import summary_view, with_view
from larder.plans import catalog, extract, features, intake, models, serving
from larder.plans.catalog import Catalog
from larder.queries.registry import all_queries
from larder.scale.workspace import checkpoint
from larder.schema import FEED_SCHEMA, LOOKUP_SCHEMA, RECIPE_REQUEST_SCHEMA
from larder.session import build_session
from larder.sources import files
from larder.sources.records import read_records
from larder.streaming import feed, requests
from larder.streaming.runner import read_parquet_stream

Arguments = argparse.Namespace

_STREAMS = {
    "insert": (FEED_SCHEMA, feed.insert_new_products),
    "dimensions": (FEED_SCHEMA, feed.count_dimensions),
    "monitor": (FEED_SCHEMA, feed.monitor_load),
    "misses": (LOOKUP_SCHEMA, requests.watch_lookup_misses),
    "recipes": (RECIPE_REQUEST_SCHEMA, requests.answer_recipes),
}


def _load_stop_words(spark: SparkSession, args: Arguments) -> tuple[str, ...]:
    return (
        stop_word_list(files.read_table(spark, args.stop_words))
        if args.stop_words
        else english_stop_words()
    )


def _read_products(spark: SparkSession, args: Arguments) -> DataFrame:
    """The products of a catalog folder, or of a Parquet or CSV table."""
    stored = Catalog(spark, args.input)
    return (
        stored.products()
        if stored.table.exists()
        else features.read_products(spark, args.input)
    )


def _print_json_lines(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Cut a raw dump down to the complete products of some markets, as CSV."""
    extract.extract_markets(
        spark,
        args.input,
        args.output,
        args.markets,
        args.single_file,
        None,
        args.quoted,
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build a fresh catalog from a raw dump."""
    target = Catalog(spark, args.catalog)
    catalog.build_from_dump(
        target,
        args.input,
        datetime.now(UTC),
        args.markets,
        schema=None,
        quoted=args.quoted,
    )


def _intake(spark: SparkSession, args: Arguments) -> None:
    """Recover the records of delivered CSV files and quarantine the unusable ones."""
    _print_json_lines(
        intake.ingest_files(spark, args.input, args.output)
        .groupBy("status")
        .count()
        .orderBy("status")
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Insert the delivered products whose code the catalog lacks."""
    records = read_records(spark, args.input)
    target = Catalog(spark, args.catalog)
    now = datetime.now(UTC)
    if args.validate_only:
        _print_json_lines(catalog.validate_load(records, target.products()))
    else:
        load = catalog.CatalogLoad(
            target, records, args.load_id or f"{now:%Y%m%d-%H%M%S}", now
        )
        print(json.dumps(load.run(args.batches)))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of feed messages into the catalog."""
    catalog.merge_feed(
        Catalog(spark, args.catalog), files.read_parquet(spark, args.input)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold the catalog's inserts and updates into one snapshot."""
    Catalog(spark, args.catalog).table.compact()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the catalog's products as one Parquet table, which the other commands can read."""
    catalog.export_products(Catalog(spark, args.catalog), args.output)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Export the feature table of a product table."""
    features.export_feature_table(spark, args.input, args.output)


def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Tokenise and weigh the English ingredients of a Parquet dump."""
    features.preprocess_ingredients(
        spark, args.input, args.output, args.model, _load_stop_words(spark, args)
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit the content, serving and text models and the search index, each in a folder of its own."""
    stop_words = _load_stop_words(spark, args)
    products = features.read_products(spark, args.input, args.fallback)
    models.train_content_model(
        spark, args.input, f"{args.output}/content", stop_words, args.fallback
    )
    models.evaluate_keyword_search(products, f"{args.output}/content")
    models.build_serving_features(products, stop_words, f"{args.output}/serving")
    models.build_content_index(products, stop_words, f"{args.output}/serving")
    models.export_text_model(products, stop_words, f"{args.output}/text")
    models.build_text_index(products, stop_words, f"{args.output}/index")


def _search(spark: SparkSession, args: Arguments) -> None:
    """Print the best products for some keywords."""
    products = _read_products(spark, args)
    found = search.keyword_search_one(
        products,
        args.keywords,
        args.country,
        args.min_grade,
        args.exclude_allergens,
        args.max_results,
    )
    _print_json_lines(
        with_view(checkpoint(found), products, summary_view()).orderBy("rank")
    )


def _find(spark: SparkSession, args: Arguments) -> None:
    """Print the most relevant products for some words, from the index that `train` stored."""
    fields = {
        name: getattr(args, name)
        for name in ("grade", "category", "brand", "max_results")
    }
    _print_json_lines(
        serving.search_one(
            _read_products(spark, args), f"{args.models}/index", args.words, **fields
        )
    )


def _similar(spark: SparkSession, args: Arguments) -> None:
    """Print products like a given one, from the vectors that `train` stored."""
    _print_json_lines(
        serving.recommend_one(
            _read_products(spark, args),
            f"{args.models}/serving",
            args.code,
            args.max_results,
        )
    )


def _details(spark: SparkSession, args: Arguments) -> None:
    """Print one product's details."""
    _print_json_lines(
        serving.get_product_details(_read_products(spark, args), args.code)
    )


def _browse(spark: SparkSession, args: Arguments) -> None:
    """Print the first products of a category or a country."""
    _print_json_lines(
        browse.browse_one(
            _read_products(spark, args),
            args.category,
            args.country,
            args.regex,
            args.max_results,
        )
    )


def _recipe(spark: SparkSession, args: Arguments) -> None:
    """Print the best products of a country for a recipe's ingredients."""
    fields = (
        "country",
        "ingredients",
        "grades",
        "exclude_allergens",
        "diets",
        "packaging_preference",
        "max_results",
    )
    request = {name: getattr(args, name) for name in fields}
    _print_json_lines(recipes.recommend_one(_read_products(spark, args), request))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Work through the Parquet files that have reached a folder since the job last ran."""
    schema, job = _STREAMS[args.job]
    arrivals = read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    target = Catalog(spark, args.catalog)
    job(
        arrivals,
        target if job is feed.insert_new_products else target.products(),
        args.output,
    ).show()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Merge the feed files that have arrived into the catalog, and keep the index that `train` stored current."""
    arrivals = read_parquet_stream(spark, args.input, FEED_SCHEMA, args.files_per_batch)
    feed.merge_and_index(
        arrivals, Catalog(spark, args.catalog), args.output, f"{args.models}/index"
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables. Shows its first rows, or stores all as Parquet."""
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Jobs over a food-product catalog."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[SparkSession, Arguments], None], *paths: str, **options
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **options,
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=f"the {path} path")
        return added

    extract_command = command(_extract, "input", "output")
    build = command(_build, "input", "catalog")
    extract_command.add_argument("--single-file", action="store_true")
    for added in (extract_command, build):
        added.add_argument("--markets", nargs="+", default=TARGET_MARKETS)
        added.add_argument(
            "--quoted",
            action="store_true",
            help="the dump quotes fields that hold tabs or line breaks",
        )
    command(_intake, "input", "output")

    load = command(_load, "input", "catalog")
    load.add_argument(
        "--validate-only",
        action="store_true",
        help="compare with the catalog and write nothing",
    )
    load.add_argument(
        "--load-id", help="name the load; give the same name again to resume it"
    )
    load.add_argument(
        "--batches",
        type=int,
        default=1,
        help="commit the new products in this many parts",
    )
    command(_merge, "input", "catalog")
    command(_compact, "catalog")
    command(_export, "catalog", "output")

    command(_features, "input", "output")
    preprocess = command(_preprocess, "input", "output", "model")
    train = command(_train, "input", "output")
    train.add_argument("--fallback", help="the path to read if the input is missing")
    for added in (preprocess, train):
        added.add_argument(
            "--stop-words",
            help="a table with the column `word`; Spark's English list by default",
        )

    search_command = command(_search, "input")
    recipe = command(_recipe, "input")
    search_command.add_argument("keywords")
    search_command.add_argument("--country")
    search_command.add_argument("--min-grade")
    recipe.add_argument("country")
    recipe.add_argument("ingredients", nargs="+")
    recipe.add_argument("--grades", nargs="+")
    recipe.add_argument("--diets", nargs="+")
    recipe.add_argument("--packaging-preference")
    for added in (search_command, recipe):
        added.add_argument("--exclude-allergens", nargs="+")

    find = command(_find, "input", "models")
    similar = command(_similar, "input", "models")
    find.add_argument("words")
    for option in ("--grade", "--category", "--brand"):
        find.add_argument(option)
    for added in (similar, command(_details, "input")):
        added.add_argument("code")
    browse_command = command(_browse, "input")
    browse_command.add_argument("--category")
    browse_command.add_argument("--country")
    browse_command.add_argument(
        "--regex", action="store_true", help="read both as regular expressions"
    )
    for added, length in (
        (search_command, 10),
        (recipe, 15),
        (find, 20),
        (similar, 10),
        (browse_command, 50),
    ):
        added.add_argument("--max-results", type=int, default=length)

    stream = command(_stream, "input", "catalog", "output")
    stream.add_argument("--job", required=True, choices=list(_STREAMS))
    for added in (stream, command(_follow, "input", "catalog", "models", "output")):
        added.add_argument("--files-per-batch", type=int, default=100)

    listing = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in all_queries().items()
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=list(all_queries()), metavar="name")
    query.add_argument("input", help="the folder of tables")
    query.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    args.run(build_session(), args)
