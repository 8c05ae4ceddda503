"""A five-file corpus through the folder jobs, checked against hand-computed values."""

import math
import os

import pytest
from ranklex.sources.folders import read_text_corpus

GOLDEN = {
    "a.txt": "Zorp is teal\nZorp",
    "b.txt": "teal\telephant",
    "c.txt": "Mira ran a Quill-Race.",
    "d.txt": "well-known",
    "e.txt": "",
}
L2 = math.log10(1 + 5 / 2)  # a term in 2 of 5 documents
L1 = math.log10(1 + 5 / 1)  # a term in 1 of 5 documents
INDEX = {
    ("-", "c.txt"): L2, ("-", "d.txt"): L2, (".", "c.txt"): L1, ("a", "c.txt"): L1,
    ("mira", "c.txt"): L1, ("quill", "c.txt"): L1, ("elephant", "b.txt"): L1,
    ("zorp", "a.txt"): (1 + math.log10(2)) * L1, ("is", "a.txt"): L1, ("known", "d.txt"): L1,
    ("race", "c.txt"): L1, ("ran", "c.txt"): L1, ("well", "d.txt"): L1,
    ("teal", "a.txt"): L2, ("teal", "b.txt"): L2,
}
RANKINGS = {
    "zorp teal zorp": [("a.txt", 2.568864), ("b.txt", 0.544068)],
    "Quill-Race Mira Love Crocodile": [("c.txt", 2.878522), ("d.txt", 0.544068)],
    "TEAL": [("a.txt", 0.544068), ("b.txt", 0.544068)],
    "crocodile": [],
    "": [],
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    write_files(str(root / "input"), GOLDEN)
    return root


def _read_in_part_order(spark, folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


def test_empty_files_count_hidden_files_do_not(spark, tmp_path):
    write_files(str(tmp_path / "in"), {"a.txt": "x y", "empty.txt": "", "_SUCCESS": "x z", ".swp": "z"})
    corpus = read_text_corpus(spark, [str(tmp_path / "in")])
    docs = sorted(r["doc_id"] for r in corpus.select("doc_id").distinct().collect())
    assert docs == ["a.txt", "empty.txt"]


def test_odd_file_names_are_kept_exactly(spark, tmp_path):
    names = ["b c%é.txt", "a+b.txt", "a=b.txt", "UPPER.TXT"]
    write_files(str(tmp_path / "in"), {n: "word" for n in names})
    docs = {r["doc_id"] for r in read_text_corpus(spark, [str(tmp_path / "in")]).collect()}
    assert docs == set(names)
