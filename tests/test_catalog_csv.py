"""Reading metadata delivery CSVs with the declared schema (made-up deliveries)."""

import os
import tempfile
import time

from tonal.sources.catalog import current_catalog, read_catalog_csv


def test_catalog_csv_latest_delivery_wins_and_bad_ids_are_rejected(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    header = "ID,composer,composition,movement,ensemble,source,transcriber,catalog_name,seconds\n"
    first = os.path.join(root, "export_1.csv")
    second = os.path.join(root, "export_2.csv")
    with open(first, "w") as out:
        out.write(header + "1727,Anna Holm ,Sonata,1. Allegro,Solo Piano,A,T,Op. 1,300\n"
                  "x,Nobody,Nothing,,,,,,\n")
    with open(second, "w") as out:
        out.write(header + '1727,Anna Holm,"Sonata, revised",1. Allegro,Solo Piano,A,T,Op. 1,310\n')
    now = time.time()
    os.utime(first, (now - 100, now - 100))
    os.utime(second, (now, now))
    rows = read_catalog_csv(spark, root)
    assert rows.count() == 3
    current = {r["id"]: r for r in current_catalog(rows).collect()}
    assert set(current) == {1727}
    assert current[1727]["composition"] == "Sonata, revised"
    assert current[1727]["seconds"] == 310


def test_catalog_csv_keeps_quotes_and_the_last_line_of_an_id_wins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "export.csv")
    with open(path, "w") as out:
        out.write("ID,composer,composition,movement,ensemble,source,transcriber,catalog_name,seconds\n"
                  '1728,Zoe,"Sonata ""Sun"" x, y",1,Solo,A,T,Op. 1,300\n'
                  '1728,Anna,"Sonata ""Moon"" x, y",1,Solo,A,T,Op. 1,310\n')
    row = current_catalog(read_catalog_csv(spark, path)).first()
    assert (row["composer"], row["composition"], row["seconds"]) == ("Anna", 'Sonata "Moon" x, y', 310)
