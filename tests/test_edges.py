"""Text and files at their edges: marks, line ends, spaces in names, broken documents."""

from builders import sale, sales_df
from pyspark.sql import functions as F

from ludostat.functions.text import fold_accents, strict_date, trim_whitespace
from ludostat.operators.quality import sales_quarantine
from ludostat.sources.inventory_xml import broken_inventory_files, flatten_inventory_xml


def test_marks_line_ends_and_no_break_spaces(spark):
    rows = spark.createDataFrame([("Ne\u0301bula",), ("N\u00e9bula",), ("\u03ac",)], "t string")
    assert [r[0] for r in rows.select(fold_accents(F.col("t"))).collect()] == ["nebula", "nebula", "\u03b1"]
    dates = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "t string")
    assert [r[0] is None for r in dates.select(strict_date(F.col("t"))).collect()] == [False, True]
    padded = spark.createDataFrame([("\u00a0a b\u00a0\n",)], "t string")
    assert padded.select(trim_whitespace(F.col("t"))).first()[0] == "a b"


def test_spaces_in_names_stay_and_broken_files_are_listed(spark):
    entry = lambda name: f'<plataforma nombre="{name}"><stock> 3 </stock></plataforma>'
    xml = (f'<inventario fecha_actualizacion="2024-01-01"><juego id="G1"><titulo> T </titulo><plataformas>'
           f'{entry("PS5 ")}{entry("PS5")}</plataformas></juego></inventario>')
    files = spark.createDataFrame([("a.xml", xml), ("b.xml", xml[:150])], "file_name string, xml string")
    got = {(r.platform, r.title, r.stock) for r in flatten_inventory_xml(files).collect()}
    assert got == {("PS5 ", " T ", 3), ("PS5", " T ", 3)}
    assert [r.file_name for r in broken_inventory_files(files).collect()] == ["b.xml"]


def test_quarantine_keeps_the_date_as_written(spark):
    rows = [sale("V1", sale_date="2024-01-01"), sale("V1", sale_date="02/03/2024")]
    assert [r.sale_date for r in sales_quarantine(sales_df(spark, rows)).collect()] == ["02/03/2024"]
