"""Export then re-read returns the rendered rows unchanged."""

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions.text import render_text
from landfall.sinks.csv import export_csv, read_text_table
from landfall.workspace import new_run_dir

ALPHABET = st.sampled_from(list('ab ,"\n\t;xé✓') + ["NA", '""', "\\", " "])
VALUES = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(VALUES, VALUES), min_size=0, max_size=30), single=st.booleans())
def test_export_reads_back_rendered_text(spark, rows, single):
    df = spark.createDataFrame(rows, "a string, b string")
    rendered = df.select(render_text("a").alias("a"), render_text("b").alias("b"))
    path = f"{new_run_dir(spark, 'roundtrip-test')}/out"
    export_csv(rendered.repartition(3), path, single_file=single, min_files=5)
    back = read_text_table(spark, path, ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rendered.collect())
