"""Tests that results are unchanged when tasks fail partway through and are retried."""

from pathlib import Path

from pyspark import TaskContext

from shelfmart.llm import files, token_store, warc
from shelfmart.llm.minhash_dedup import find_near_duplicates
from tests.llm.support import (
    index_by_id,
    documents,
    generate_text,
    text_components,
    tokenizer_file,
)
from tests.test_lost_tasks import failing_once


def fail_first_attempts(monkeypatch, module) -> None:
    """Make each task's first attempt write a partial file and then fail."""
    original_create_file = files.create_file

    def create_file_or_fail(folder: str, name: str):
        if TaskContext.get().attemptNumber() > 0:
            return original_create_file(folder, name)
        with original_create_file(folder, name) as file:
            file.write(b"made-up half of a file")
        raise OSError("lost by the test")

    monkeypatch.setattr(module, "create_file", create_file_or_fail)


def test_archive_ignores_files_from_failed_attempts(spark, tmp_path, monkeypatch):
    fail_first_attempts(monkeypatch, warc)
    rows = [(n, "u", generate_text(n, 9)) for n in range(20)]
    path = str(tmp_path)
    warc.write_archive(
        spark.createDataFrame(rows, "page_id long, url string, html string"), path
    )
    index = warc.read_index(spark, path)
    result = warc.read_records(index, path).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in result) == rows
    )
    assert (
        len(list(Path(path, "records").iterdir()))
        == 2 * index.select("file").distinct().count()
    )


def test_token_store_ignores_files_from_failed_attempts(spark, tmp_path, monkeypatch):
    fail_first_attempts(monkeypatch, token_store)
    docs = documents(spark, [(n, "a") for n in range(20)])
    path = str(tmp_path)
    token_store.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    result = token_store.read_tokens(
        token_store.read_block_index(spark, path), path
    ).collect()
    assert sorted(row[:3] for row in result) == [(n, 2 * n, 2) for n in range(20)]


def test_components_are_correct_after_scan_retries(spark):
    texts = {n: f"{generate_text(n % 7, 80)} {n}" for n in range(40)}
    result = index_by_id(
        find_near_duplicates(failing_once(documents(spark, texts.items())))
    )
    assert {n: row.component_id for n, row in result.items()} == text_components(
        texts, 5
    )
