"""Expected results of single operators on small rows; all rows are made up for the tests."""

import datetime as dt
import tracemalloc

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.numbers import exact_pct, mean_of_parts
from reelhouse.operators import availability, breadth, external, history, joins, quantiles
from reelhouse.plans import catalog, queries
from reelhouse.session import fresh_path, input_fingerprint
from reelhouse.sources.store import CatalogStore
from reelhouse.streaming import provider_stream


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def test_means_and_shares_of_very_many_rows(spark):
    n = 30_000_000_000_000
    df = spark.createDataFrame([(n, 2 * n)], "n long, all long").withColumn("total", (F.col("n") * 7.25).cast("decimal(27,3)"))
    row = df.select(mean_of_parts(F.col("total"), F.col("n"), 2).alias("mean"), exact_pct(F.col("n"), F.col("all")).alias("pct")).first()
    assert tuple(row) == (7.25, 50.0)


def test_quantiles_of_more_rows_than_one_bracket(spark):
    values = spark.range(60_001).select((F.col("id") * 7919 % 60_001).alias("v"))
    row = quantiles.exact_quantiles(values, "v", ["0.25", "0.5", "0.9999"]).first()
    assert (row.n, float(row.q0), float(row.q1), float(row.q2)) == (60_001, 15_000.0, 30_000.0, 59_994.0)
    near = quantiles.approx_quantiles(values, "v", [0.5]).first()
    assert near.n == 60_001 and abs(near.q0 - 30_000) <= 7
    empty = quantiles.exact_quantiles(values.limit(0), "v", ["0.5"]).first()
    assert tuple(empty) == (0, None)


def test_inputs_are_told_apart_by_their_files(spark):
    path = fresh_path(spark, "tests", "inputs")
    spark.range(3).write.parquet(f"{path}/part=1")
    before = input_fingerprint(spark, [path])
    assert input_fingerprint(spark, [path]) == before
    spark.range(3).write.mode("overwrite").parquet(f"{path}/part=1")
    assert input_fingerprint(spark, [path]) != before


def searches(spark):
    rows = [("Dune", 2021, "movie", '{"results":[{"id":5},{"id":6}]}', at(2)), ("Dune", 2021, "movie", '{"results":[{"id":9}]}', at(1)),
            ("Dune", 2021, "tv", '{"results":[{"id":5}]}', at(1)), ("Lost", None, "tv", '{"results":[]}', at(1)), ("Cut", 2000, "movie", '{"resu', at(1))]
    return spark.createDataFrame(rows, "title string, year int, content_type string, body string, fetched_at timestamp")


def titles(spark):
    rows = [("tt1", "Dune", "movie", 2021), ("tt2", "Dune", "tv_show", 2021), ("tt3", "Lost", "tv_show", None), ("tt4", "Cut", "movie", 2000)]
    return spark.createDataFrame(rows, "imdb_id string, title string, content_type string, year int")


def responses(spark):
    netflix = '{"results":{"IN":{"flatrate":[{"provider_id":8,"provider_name":"Netflix"}],"rent":[{"provider_id":900,"provider_name":"Shop"}]}}}'
    shop = '{"results":{"US":{"rent":[{"provider_id":900,"provider_name":"Shop"}]}}}'
    rows = [(5, "movie", shop, at(1)), (5, "movie", netflix, at(3)), (5, "movie", netflix, at(2)), (5, "movie", '{"results":{}}', at(5)),
            (5, "movie", netflix, at(6)), (5, "movie", "{cut", at(4)), (5, "tv", shop, at(1)), (5, "movie", netflix, at(6))]
    return spark.createDataFrame(rows, "external_id long, content_type string, body string, fetched_at timestamp")


def test_external_ids_come_from_the_newest_search_of_the_same_kind(spark):
    found = availability.resolve_external_ids(titles(spark), searches(spark)).collect()
    assert {r.imdb_id: r.external_id for r in found} == {"tt1": 5, "tt2": 5, "tt3": None, "tt4": None}


def test_newest_response_and_availability(spark):
    newest = availability.select_latest_responses(responses(spark)).collect()
    assert {(r.external_id, r.content_type): r.fetched_at for r in newest} == {(5, "movie"): at(6), (5, "tv"): at(1)}
    rows = availability.build_availability(titles(spark), searches(spark), responses(spark)).collect()
    got = sorted((r.imdb_id, r.platform, r.monetization, r.region, r.has_offer) for r in rows)
    assert got == [("tt1", "Netflix", "flatrate", "IN", True), ("tt1", "Shop", "rent", "IN", True), ("tt2", "Shop", "rent", "US", True),
                   ("tt3", "Not Available", "", "", False), ("tt4", "Not Available", "", "", False)]
    raw = availability.offers_from_responses(titles(spark), searches(spark), responses(spark))
    assert raw.columns == ["title", "imdb_id", "content_type", "platform", "platform_group", "monetization", "presentation", "region"]


def test_availability_history_has_a_row_per_unbroken_run(spark):
    got = sorted(tuple(r)[1:] for r in history.availability_history(responses(spark)).collect())
    assert got == sorted([
        ("movie", "Shop", at(1), at(3), at(5), 3), ("movie", "Netflix", at(2), at(3), at(5), 2),
        ("movie", "Netflix", at(6), at(6), None, 1), ("movie", "Shop", at(6), at(6), None, 1), ("tv", "Shop", at(1), at(1), None, 1)])


def test_gaps_and_monthly_churn(spark):
    def body(*names):
        listed = ", ".join(f'{{"provider_name": "{n}"}}' for n in names)
        return f'{{"results": {{"IN": {{"flatrate": [{listed}]}}}}}}'

    seen = [  # title 1 leaves everything twice, title 2 moves over and never comes back
        (1, dt.datetime(2025, 1, 1), body("A")), (1, dt.datetime(2025, 1, 9), body()), (1, dt.datetime(2025, 1, 20), '{"results": {}}'),
        (1, dt.datetime(2025, 2, 2, 12), body("A", "B")), (1, dt.datetime(2025, 2, 3), body()), (1, dt.datetime(2025, 3, 1), body("B")),
        (1, dt.datetime(2025, 1, 15), "cut off {"), (1, dt.datetime(2025, 3, 1), body("B")),
        (2, dt.datetime(2025, 1, 5), body()), (2, dt.datetime(2025, 1, 6), body("A")), (2, dt.datetime(2025, 1, 7), body("B")),
        (2, dt.datetime(2025, 3, 7), body())]
    responses = spark.createDataFrame([(i, "tv", b, t) for i, t, b in seen], "external_id long, content_type string, body string, fetched_at timestamp")
    assert sorted(tuple(r) for r in history.title_availability_gaps(responses).collect()) == [
        (1, "tv", dt.datetime(2025, 1, 9), dt.datetime(2025, 2, 2, 12), 24.5), (1, "tv", dt.datetime(2025, 2, 3), dt.datetime(2025, 3, 1), 26.0)]
    month = lambda m: dt.date(2025, m, 1)
    assert sorted(tuple(r) for r in history.platform_churn(responses).collect()) == [
        ("A", month(1), 1, 1, 2, 0), ("A", month(2), 0, 1, 1, 0),
        ("B", month(1), 0, 1, 0, 1), ("B", month(2), 0, 1, 1, 1), ("B", month(3), 0, 1, 1, 1)]


def test_offers_without_ids_are_enriched_by_title(spark):
    offers = spark.createDataFrame([("Dune", None), ("dune", None)], "title string, imdb_id string")
    known = titles(spark)
    for c in ("content_type", "platform", "platform_group", "monetization", "presentation", "region"):
        offers = offers.withColumn(c, F.lit("x"))
    for c in ("imdb_rating", "genre_primary", "vote_weighted_score", "is_recent"):
        known = known.withColumn(c, F.lit("7"))
    got = sorted((r.title, r.content_type_titles or "") for r in joins.enrich_offers_by_title(offers, known).collect())
    assert got == [("Dune", "movie"), ("Dune", "tv_show"), ("dune", "")]


def test_offers_of_shared_names_are_multiplied_by_many_tasks(spark):
    # Made-up names: 40 of them, each with titles of several decades, one without a year and one repeated row.
    years = [1931, 1938, 1939, 2004, 2004, None]
    known = spark.createDataFrame(
        [(f"Name {i}", y, 7.5, "Drama", 6.5, 0, kind) for i in range(40) for y in years for kind in ("movie", "tv_show")]
        + [(None, 1999, 7.5, "Drama", 6.5, 0, "movie")],
        "title string, year int, imdb_rating double, genre_primary string, vote_weighted_score double, is_recent int, content_type string")
    names = [f"Name {i}" for i in range(40)] * 2 + ["Unknown", None]
    offers = spark.createDataFrame([(n, *"abcdefg") for n in names], ", ".join(f"{c} string" for c in joins.OFFER_COLUMNS)).coalesce(1)
    got = joins.enrich_offers_by_title(offers, known)
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    want = [(n, y, kind) for n in names[:80] for y in years for kind in ("movie", "tv_show")]
    want += [("Unknown", None, None), (None, None, None)]
    assert got.columns == joins.ENRICHED_OFFER_COLUMNS
    assert sorted(((r.title, r.year, r.content_type_titles) for r in rows), key=str) == sorted(want, key=str)
    assert len({r.task for r in rows}) > 4


SCORED = ("id,title,type,release_year,age_certification,runtime,genres,imdb_score,imdb_votes,more\r\n"
          "tm1,\" A, \"\"B\"\"\nC \",SHOW,1999.0,,90.0,\"['drama']\",6.5,808582.0,x\r\n\r\ntm2,Low,MOVIE,2000,PG,,[],4.9,5,x\r\n"
          "tm3,New,MOVIE,\"1,204\",PG,N/A,[],7.0,N/A,x\r\n")
LISTED = " SHOW_ID, TYPE, TITLE, RELEASE_YEAR, RATING, LISTED_IN\ns1,TV Show,Old,1980,PG,\"Dramas, Comedies\"\n"


def csv_files(spark):
    rows = [(7, "netflix_a.csv", SCORED), (8, "HULU_B.CSV", LISTED), (9, "odd.csv", "name\nx\n"), (10, "none.csv", "")]
    return spark.createDataFrame(rows, "file_id long, file_name string, content string")


def test_csv_exports_keep_their_numbers(spark, caplog):
    rows = {r.imdb_id: r for r in external.enrich_external(external.read_export_files(csv_files(spark))).collect()}
    assert set(rows) == {"KGL_tm1", "KGL_tm3", "KGL_s1"}
    first = rows["KGL_tm1"]
    assert (first.votes, first.runtime_min, first.year, first.platform, first.content_type) == (808582, 90.0, 1999, "Netflix", "tv_show")
    assert (rows["KGL_tm3"].votes, rows["KGL_tm3"].runtime_min, rows["KGL_tm3"].year) == (10000, None, None)
    assert (rows["KGL_s1"].platform, rows["KGL_s1"].imdb_rating, rows["KGL_s1"].votes) == ("Hulu", 7.0, 10000)
    assert "odd.csv" in caplog.text and "netflix" not in caplog.text


def test_adapted_exports_and_their_platform_rows(spark):
    listed = spark.createDataFrame(
        [("s1", "TV", " Old ", 1980, None, "Dramas", "hulu.csv"), ("s2", None, None, None, "", None, "x.csv")],
        "show_id string, type string, title string, release_year int, rating string, listed_in string, file_name string")
    adapted = external.read_external_catalog([listed, spark.createDataFrame([(1,)], "other int")])
    got = {r.imdb_id: (r.title, r.content_type, r.certificate, r.platform) for r in adapted.collect()}
    assert got == {"KGL_s1": ("Old", "tv_show", "Unknown", "Hulu"), "KGL_s2": ("Unknown", "movie", "Unknown", "Unknown")}
    platforms = external.derive_platform_rows(external.enrich_external(adapted)).collect()
    assert [(r.imdb_id, r.platform, r.monetization) for r in platforms] == [("KGL_s1", "Hulu", "flatrate")]
    assert external.read_external_catalog([spark.createDataFrame([(1,)], "other int")]).collect() == []


def test_samples_are_capped_per_file_and_repeatable(spark):
    rows = spark.range(50).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") < 40, "a").otherwise("b").alias("file_name"))
    first = {r.id for r in external.sample_per_file(rows, "id", 12).collect()}
    assert first == {r.id for r in external.sample_per_file(rows.repartition(7), "id", 12).collect()}
    assert len([i for i in first if int(i) < 40]) == 12 and len(first) == 22


def test_platform_breadth(spark):
    kinds = {f.name: f.dataType.simpleString() for f in schemas.STORED_PLATFORMS}
    rows = [("tt1", "Netflix", "Netflix", 6.0), ("tt1", "netflix", "Netflix", 7.5), ("tt1", "Shop", "Other", 7.5), ("tt2", "Netflix", "Netflix", None),
            ("tt2", "Not Available", "Not Available", 9.0), ("", "Shop", "Other", 5.0), (None, "Shop", "Netflix", 5.0), ("tt3", "Shop", "Other", 8.0), ("tt3", "", "Other", 8.0)]
    platforms = spark.createDataFrame(rows, "imdb_id string, platform string, platform_group string, imdb_rating double").withColumn(
        "imdb_rating", F.col("imdb_rating").cast(kinds["imdb_rating"]))
    genres = spark.createDataFrame([("tt1", "Drama"), ("tt1", "drama"), ("tt1", "War"), ("tt2", "DRAMA"), ("tt2", "unknown")], "imdb_id string, genre string")
    assert {tuple(r) for r in breadth.platform_genre_mix(platforms, genres).collect()} == {("Netflix", "DRAMA", 2), ("Netflix", "War", 1)}
    names = spark.createDataFrame([("tt1", "A"), ("tt2", "B"), ("", "C"), ("tt3", "D")], "imdb_id string, title string")
    assert {tuple(r) for r in breadth.title_platform_count(names, platforms).collect()} == {
        ("tt1", "A", 2, "Netflix|Other"), ("tt2", "B", 1, "Netflix"), ("", "C", 0, ""), ("tt3", "D", 1, "Other")}
    assert [tuple(r) for r in breadth.platform_rating_band(platforms).collect()] == [("Netflix", 0, 0, 1, 0, 1)]
    assert [tuple(r) for r in breadth.platform_overlap(platforms).collect()] == [("Netflix", "Shop", 2, 2, 1, 33.3)]
    # Offers without an id carry no title, but still name their platform.
    more = platforms.unionByName(spark.createDataFrame([(None, "NETFLIX", "Empty", None)], platforms.schema))
    assert [r.platform_a for r in breadth.platform_overlap(more).collect()] == ["NETFLIX"]
    assert {tuple(r) for r in breadth.platform_rating_band(more).collect()} == {("Netflix", 0, 0, 1, 0, 1), ("Empty", 0, 0, 0, 0, 0)}


def test_a_bitmap_keeps_every_key_that_occurs_and_few_others(spark):
    table = spark.range(60_000).select(F.concat(F.lit("name "), "id").alias("name"), "id")
    batch = spark.createDataFrame([(f"name {i}",) for i in range(0, 90_000, 300)] + [(None,), ("",)], "name string")
    kept = joins.possible_matches(table, batch, "name")
    assert kept.columns == ["name", "id"]
    ids = {r.id for r in kept.collect()}
    assert ids >= set(range(0, 60_000, 300)) and len(ids) < 220
    assert joins.possible_matches(table, batch.limit(0), "name").collect() == []


def test_offers_with_an_empty_id_match_no_title(spark):
    offers = spark.createDataFrame([("A", ""), ("B", None), ("C", "tt1")], "title string, imdb_id string")
    known = titles(spark).withColumn("imdb_id", F.when(F.col("imdb_id") == "tt1", "tt1").otherwise(""))
    for c in ("content_type", "platform", "platform_group", "monetization", "presentation", "region"):
        offers = offers.withColumn(c, F.lit("x"))
    for c in ("imdb_rating", "genre_primary", "vote_weighted_score", "is_recent"):
        known = known.withColumn(c, F.lit("7"))
    got = sorted((r.title, r.imdb_rating or "") for r in joins.enrich_offers_by_id(offers, known).collect())
    assert got == [("A", ""), ("B", ""), ("C", "7")]


def test_a_provider_stream_ends_with_the_offers_of_each_newest_response(spark):
    folder, root = fresh_path(spark, "tests", "responses"), fresh_path(spark, "tests", "offers")
    rows = responses(spark).withColumn("n", F.monotonically_increasing_id())
    for n in [r.n for r in rows.orderBy(F.desc("fetched_at")).collect()]:  # newest first, one file each
        rows.where(F.col("n") == n).drop("n").coalesce(1).write.mode("append").parquet(folder)
    store = provider_stream.provider_store(spark, root)
    got = provider_stream.run_provider_stream(spark, folder, store, f"{root}/_progress")
    want = availability.select_best_offers(availability.flatten_provider_offers(availability.select_latest_responses(responses(spark))))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect()) != []


def test_title_history_keeps_a_row_per_unbroken_version(spark):
    def record(name, day, order, title="A", year="2001", plot=None):
        return (name, title, year, plot, at(day), order)

    rows = [record("tt1", 1, 1), record("tt1", 2, 2, title=" A ", year=None), record("tt1", 3, 3, year="2002.0", plot="x"),
            record("tt1", 3, 4, year="2003"), record("tt1", 5, 5, year="2001"), record("", 1, 6), record(None, 1, 7), record("tt2", 4, 8, year="?")]
    df = spark.createDataFrame(rows, "imdb_id string, title string, year string, plot string, received_at timestamp, row_order int")
    for c in history.TITLE_DETAILS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = sorted((r.imdb_id, r.title, r.year, r.valid_from, r.valid_to) for r in history.title_history(df.repartition(3)).collect())
    assert got == [("tt1", "A", 2001, at(1), at(3)), ("tt1", "A", 2001, at(5), None), ("tt1", "A", 2003, at(3), at(5)), ("tt2", "A", None, at(4), None)]


def test_the_subscription_bundle_adds_most_new_titles_first(spark):
    carried = {"Big": range(6), "Half": range(3, 8), "Twin": range(3, 8), "Small": [9], "Rent": range(20)}
    rows = [(f"tt{i}", name, "rent" if name == "Rent" else "flatrate") for name, ids in carried.items() for i in ids]
    rows += [("tt1", "BIG", "Flatrate"), ("", "Big", "flatrate"), (None, "BIG", "flatrate"), ("tt30", "not available", "flatrate"), ("tt31", "", "flatrate")]
    bundle = breadth.subscription_bundle(spark.createDataFrame(rows, "imdb_id string, platform string, monetization string"))
    assert [tuple(r) for r in bundle.orderBy("position").collect()] == [
        (1, "BIG", 6, 6, 6, 66.7), (2, "Half", 5, 2, 8, 88.9), (3, "Small", 1, 1, 9, 100.0)]
    assert breadth.subscription_bundle(spark.createDataFrame([], "imdb_id string, platform string, monetization string")).collect() == []


def test_exports_add_platforms_to_known_titles_once(spark):
    store = CatalogStore(spark, fresh_path(spark, "tests", "exported"))
    store.create_tables_if_absent()

    def stored(name, rows, columns):
        df = spark.createDataFrame(rows, columns)
        for f in store.tables[name]:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        store.append(name, df)

    stored("titles", [("tt1", "Dune", "movie", 2021), ("tt2", "Twice", "movie", 2000), ("tt3", "twice ", "movie", 2000), ("", "Blank", "movie", 2000)],
           "imdb_id string, title string, content_type string, year int")
    stored("platforms", [("tt1", "NETFLIX"), ("tt9", "Hulu")], "imdb_id string, platform string")
    exports = spark.createDataFrame(
        [(" DUNE", "movie", 2021, p) for p in ("Netflix", "Hulu", "Hulu", "Unknown")] + [("Dune", "tv_show", 2021, "Hulu"), ("Twice", "movie", 2000, "Hulu"),
                                                                                       ("Blank", "movie", 2000, "Hulu")],
        "title string, content_type string, year int, platform string")
    assert [(r.imdb_id, r.title, r.platform, r.platform_group, r.monetization) for r in catalog.add_exported_offers(store, exports).collect()] == [
        ("tt1", "Dune", "Hulu", "Hulu", "flatrate")]
    assert catalog.add_exported_offers(store, exports).collect() == [] and store.read("platforms").count() == 3


def test_stacked_sources_keep_all_rows_and_fill_missing_columns(spark, odd):
    both = queries.union_sources(spark, odd)
    scraped, imported = queries.clean_titles(spark, odd), queries.enrich_external(spark, odd)
    assert {r.source_ordinal: r["count"] for r in both.groupBy("source_ordinal").count().collect()} == {0: scraped.count(), 1: imported.count()}
    assert both.where("source_ordinal = 0 and (platform is not null or source is not null)").count() == 0
    back = both.where("source_ordinal = 1").select(*imported.columns)
    assert back.exceptAll(imported).count() == imported.exceptAll(back).count() == 0
