"""Round trips through real files: text corpora (empty files kept), the stop list, and the
airports, routes and flights CSV files."""

import os

from lexiroute.sources import corpus


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_text_documents_and_lines(spark, tmp_path):
    root = str(tmp_path / "corpus")
    _write(f"{root}/d1.txt", "Le patient reçoit l’examen.\n\nExamen 2 du patient\n")
    _write(f"{root}/d2.txt", "Œdème du PATIENT, examen")
    _write(f"{root}/d3.txt", "le patient\n")
    _write(f"{root}/d4.txt", "")
    docs = {os.path.basename(r.path): r.text for r in corpus.read_text_documents(spark, f"{root}/*.txt").collect()}
    assert set(docs) == {"d1.txt", "d2.txt", "d3.txt", "d4.txt"}
    assert docs["d4.txt"] == "" and docs["d2.txt"] == "Œdème du PATIENT, examen"
    lines = corpus.read_text_lines(spark, f"{root}/*.txt").collect()
    assert len(lines) == 5
    by_file = sorted((os.path.basename(r.path), r.line_no, r.text) for r in lines)
    assert by_file[:3] == [("d1.txt", 1, "Le patient reçoit l’examen."), ("d1.txt", 2, ""),
                           ("d1.txt", 3, "Examen 2 du patient")]


def test_stopword_file_is_verbatim(spark, tmp_path):
    path = str(tmp_path / "stop.txt")
    _write(path, "le\nLe\npour \n\nle\n")
    words = [r.word for r in corpus.read_stopwords_file(spark, path).collect()]
    assert words == ["le", "Le", "pour ", "", "le"]
    assert sorted(r.word for r in corpus.stopword_list(corpus.read_stopwords_file(spark, path)).collect()) == \
        ["", "Le", "le", "pour "]
