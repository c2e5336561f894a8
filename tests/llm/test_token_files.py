import numpy as np
import pytest

from shelfmark.llm import token_files


@pytest.mark.parametrize("block, remote", [(6, False), (64, False), (1 << 20, False), (6, True), (1 << 20, True)])
def test_lengths_across_blocks(spark, tmp_path, block, remote):
    rng = np.random.default_rng(1)
    expected = set()
    for name in ("a", "b"):
        tokens, first = [], 0
        for k, n in enumerate(rng.integers(0, 20, 30).tolist()):
            tokens += [*rng.integers(1, 9, n).tolist(), 0]
            expected.add((name, k, first, n, True))
            first += n + 1
        tokens += [5, 5] if name == "b" else []
        np.array(tokens, "<u2").tofile(tmp_path / name)
    expected.add(("b", 30, first, 2, False))
    folder = str(tmp_path)
    if remote:  # a file system that only Spark can reach
        spark.conf.set(f"fs.viewfs.mounttable.tokens{block}.link./files", f"file://{folder}")
        folder = f"viewfs://tokens{block}/files"
    got = token_files.document_lengths(spark, folder, 0, block_bytes=block).collect()
    assert all(r.file.startswith("viewfs:" if remote else "file:") for r in got)
    assert {(r.file[-1], r.document, r.first_token, r.n_tokens, r.closed) for r in got} == expected


def test_broken_and_empty_files(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    assert token_files.document_lengths(spark, str(tmp_path), 0).count() == 0
    (tmp_path / "broken").write_bytes(b"abc")
    with pytest.raises(ValueError):
        token_files.document_lengths(spark, str(tmp_path), 0)
