"""Known licenses are found in other spellings, and only as whole texts."""

from __future__ import annotations

from importlib.resources import files

from tessera.llm.license_scan import LICENSES, LONG_LICENSES, document_licenses, find_licenses


def test_whole_texts_match(spark):
    isc = LICENSES["ISC"]
    rows = [(1, isc), (2, "Copyright (c) 2020 Someone\n\n" + isc.upper().replace(",", " ;")), (3, isc + " more"), (4, None), (5, ""), (6, LICENSES["0BSD"]), (1, isc)]
    known = spark.createDataFrame(list(LICENSES.items()), "license string, text string")
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license or "") for r in find_licenses(docs, known).collect())
    assert got == [(1, "ISC"), (1, "ISC"), (2, "ISC"), (3, ""), (4, ""), (5, ""), (6, "0BSD")]
    assert find_licenses(docs.limit(0), known).count() == 0


def test_owner_lines_do_not_count_but_license_lines_do(spark):
    """Text is wrapped anew, so that a line of the license itself begins with "copyright"."""
    mit, bsd = LICENSES["MIT"], LICENSES["BSD-3-Clause"]
    wrapped = "Copyright 2021 A. Person\n\n" + mit.replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    rows = [(1, wrapped), (2, "Copyright (c) 2020, Some Group\nAll rights reserved.\n\n" + bsd), (3, LICENSES["BSD-2-Clause"]), (4, mit.replace("sublicense", "sub-licence")),
            (5, "\n".join(mit.split("\n")[:3])), (6, " ".join([mit] * 500))]
    known = spark.createDataFrame(list(LICENSES.items()), "license string, text string")
    got = {r.doc_id: r.license for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {1: "MIT", 2: "BSD-3-Clause", 3: "BSD-2-Clause", 4: "MIT", 5: None, 6: None}


def test_complete_license_files(spark, tmp_path):
    """Files as projects carry them: title, owner, text. The owners are made up."""
    owner = "\n\nCopyright (c) 2024, A. Person\n\n"
    titled = [("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"),
              ("ISC", "ISC License"), ("ISC", "The ISC License"), ("0BSD", "BSD Zero Clause License")]
    rows = [(name, title + owner + LICENSES[name]) for name, title in titled]
    long = {name: files("tessera.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8") for name in LONG_LICENSES}
    rows += long.items()
    rows += [("Apache-2.0", long["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2024 A. Person")), ("Apache-2.0", long["Apache-2.0"].split("APPENDIX")[0]),
             (None, "MIT License"), (None, "MIT License" + owner), (None, "A story\n\n" + LICENSES["MIT"])]
    spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.license for r in document_licenses(spark, str(tmp_path)).collect()}
    assert [got[k] for k in range(len(rows))] == [name for name, _ in rows]
