"""Readers and writers of the raw delimited layouts, on small edge-case files."""

import tempfile

from pyspark.sql import functions as F

from ratingscope.functions.address import category_names, postal_code, state_code, title_year
from ratingscope.functions.text import full_match, record_line
from ratingscope.operators.relational import average_by, top_k
from ratingscope.sources.text import (read_business, read_item_vectors, read_movies, read_ratings,
                                      read_reviews, write_delimited)

# Made-up records for the tests: repeated lines, empty fields, a short review line.
BUSINESS_LINES = [
    "b1^1 Oak StPalo Alto, CA 94301^List(Food, Cafes)",
    "b1^1 Oak StPalo Alto, CA 94301^List(Food, Cafes)",
    "b2^2 Elm StStanford, CA 94305^List()",
    "b3^3 YMCA WayAustin, TX 78701^List(Gyms)",
    "b4^4 Ash StAlbany, NY 12207^List(Stanford Gear, Shopping)",
    "b5^^List(Movers)",
    "b6^6 Fir StTacoma, WA 98402^",
    "b7^7 Bay StSalem, MA 01970^List(Books)",
]
REVIEW_LINES = ["r1^u1^b1^5.0", "r2^u2^b1^4.0", "r3^u1^b2^5.0", "r4^u1^b2^5.0", "r5^u3^b3^5.0",
                "r6^u2^b4^3.0", "r7^u3^b5^2.0", "r8^u1^b6^4.0", "r9^u2^b9^5.0", "r10^u2"]
VECTOR_LINES = ["1 5 0 3 0", "2 4 0 2 0", "3 0 5 0 1", "11 0 4 0 2", "4 0 0 0 0"]


def _write(lines):
    folder = tempfile.mkdtemp(prefix="run-")
    path = f"{folder}/data.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


def test_reviews_need_exactly_four_fields(spark):
    reviews = read_reviews(spark, _write(REVIEW_LINES))
    assert reviews.count() == 9
    assert reviews.where("review_id = 'r10'").count() == 0


def test_business_empty_fields_and_repeats(spark):
    business = read_business(spark, _write(BUSINESS_LINES))
    assert business.count() == 8
    b5 = business.where("business_id = 'b5'").first()
    assert b5.full_address is None and b5.categories == "List(Movers)"


def test_average_needs_no_business_record(spark):
    reviews = read_reviews(spark, _write(REVIEW_LINES))
    avg = {r.business_id: r.avg for r in average_by(reviews, "business_id", "stars", "avg").collect()}
    assert avg == {"b1": 4.5, "b2": 5.0, "b3": 5.0, "b4": 3.0, "b5": 2.0, "b6": 4.0, "b9": 5.0}


def test_tie_rules(spark):
    reviews = read_reviews(spark, _write(REVIEW_LINES))
    avg = average_by(reviews, "business_id", "stars", "avg")
    low = top_k(avg, [F.col("avg").desc(), F.col("business_id").asc()], 2).collect()
    high = top_k(avg, [F.col("avg").desc(), F.col("business_id").desc()], 2).collect()
    assert [r.business_id for r in low] == ["b2", "b3"]
    assert [r.business_id for r in high] == ["b9", "b3"]


def test_region_pattern_is_whole_string_and_null_fails_both(spark):
    business = read_business(spark, _write(BUSINESS_LINES))
    inside = {r.business_id for r in business.where(full_match("full_address", ".*CA.*")).collect()}
    outside = {r.business_id for r in business.where(~full_match("full_address", ".*CA.*")).collect()}
    assert inside == {"b1", "b2", "b3"}
    assert outside == {"b4", "b6", "b7"}
    assert business.where(full_match("full_address", "CA")).count() == 0


def test_whole_record_search_keeps_repeats(spark):
    business = read_business(spark, _write(BUSINESS_LINES))
    line = record_line(["business_id", "full_address", "categories"], "^")
    assert sorted(r.business_id for r in business.where(line.contains("Stanford")).collect()) == ["b2", "b4"]
    assert [r.business_id for r in business.where(line.contains("Palo Alto")).collect()] == ["b1", "b1"]


def test_address_and_category_parsing(spark):
    df = spark.createDataFrame(
        [("1 Oak StPalo Alto, CA 94301  ",), ("9 Rue StMontreal, QC H2X 1Y4",), ("bad, ca 94301",), (None,)],
        "a string")
    rows = df.select(state_code("a").alias("s"), postal_code("a").alias("p")).collect()
    assert [(r.s, r.p) for r in rows] == [("CA", "94301"), ("QC", "H2X 1Y4"), (None, None), (None, None)]
    cats = spark.createDataFrame([("List(Cafés,  Food , )",), ("List()",), ("Food",), (None,)], "c string")
    got = [r.n for r in cats.select(category_names("c").alias("n")).collect()]
    assert got == [["Cafés", "Food"], [], [], []]


def test_title_year(spark):
    df = spark.createDataFrame([("Harbor: Long Night, The (1990) ",), ("Name (a.k.a. X) (2001)",),
                                ("No year",), ("Bad (19x0)",)], "t string")
    assert [r.y for r in df.select(title_year("t").alias("y")).collect()] == [1990, 2001, None, None]


def test_movies_and_ratings_layouts(spark):
    movies = read_movies(spark, _write(["1::Harbor: Long Night, The (1990)::Drama|War", "2::Short::"]))
    rows = {r.movie_id: r for r in movies.collect()}
    assert rows[1].title == "Harbor: Long Night, The (1990)" and rows[1].genres == "Drama|War"
    ratings = read_ratings(spark, _write(["1::1::5::0", "1::2::4::0", "2::1::4", "3::3"]))
    assert sorted((r.user_id, r.movie_id, r.rating) for r in ratings.collect()) == [
        (1, 1, 5.0), (1, 2, 4.0), (2, 1, 4.0)]


def test_item_vectors_and_delimited_round_trip(spark):
    vectors = read_item_vectors(spark, _write(VECTOR_LINES))
    assert {r.movie_id: r.cells for r in vectors.collect()}[11] == [0.0, 4.0, 0.0, 2.0]
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    reviews = read_reviews(spark, _write(REVIEW_LINES))
    write_delimited(reviews, out, "^")
    back = read_reviews(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, reviews.collect()))


def test_item_vectors_long_form_regroups_to_the_wide_form(spark):
    path = _write(VECTOR_LINES + ["12"])
    wide = {r.movie_id: r.cells for r in read_item_vectors(spark, path).collect()}
    cells = read_item_vectors(spark, path, long=True).collect()
    assert len(cells) == sum(len(c) for c in wide.values())
    regrouped = {}
    for r in sorted(cells, key=lambda r: (r.movie_id, r.position)):
        regrouped.setdefault(r.movie_id, []).append(r.value)
    assert regrouped == {m: c for m, c in wide.items() if c}
    assert wide[12] == []
