"""Read and write a tokenized corpus as bit-packed files, in ascending order of document id.

Each task encodes one range of ids and writes its own files, with names unique to the task attempt.
The directory's ``manifest`` table is written last and lists the files from the attempts that Spark
accepted. Readers only open listed files, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from pulsemart.llm.arrays import to_binary_array
from pulsemart.llm.bit_packing import TokenFile, TokenFileWriter, id_width
from pulsemart.llm.corpus import select_texts_by_id
from pulsemart.llm.tokenizing import shared_encoder
from pulsemart.llm.workers import Columns, map_partitions
from pulsemart.operators.numbering import number_rows
from pulsemart.runtime import filesystem
from pulsemart.runtime.scratch import materialize

MANIFEST = "manifest"

_MANIFEST_DDL = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and rows
    that share an id are stored once. Empty input produces an empty manifest.

    Args:
        docs: the corpus.
        directory: the output directory, on storage shared by all executors.
        tokenizer_path: a ``tokenizers`` file readable from the driver.
        end_id: the end-of-document token id.
        file_bytes: the target file size. A file is closed after the first block that reaches it.

    Raises:
        FileExistsError: if the directory already contains a tokenized corpus.
    """
    spark = docs.sparkSession
    manifest_path = filesystem.join(directory, MANIFEST)
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{directory} already holds token files.")
    uri = filesystem.qualify_path(spark, directory)
    tokenizer_json = Path(tokenizer_path).read_bytes()
    width = id_width(
        max(end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for first_batch in batches:
            filename = f"{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{root}/{filename}") as stream:
                writer = TokenFileWriter(stream, width)
                for batch in chain([first_batch], batches):
                    encoded = shared_encoder(tokenizer_json).encode(
                        batch["text"], end_id
                    )
                    writer.add_block(batch["doc_id"].to_numpy(), *encoded)
                    if stream.tell() >= file_bytes:
                        break
                doc_ids, n_tokens = writer.finish()
            yield [filename], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens]

    sorted_texts = (
        select_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    entries = materialize(
        map_partitions(sorted_texts, write_partition, _MANIFEST_DDL), "manifest"
    )
    number_rows(entries, ["first_doc_id"], "start", 0, "n_tokens").write.parquet(
        manifest_path
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the total token count of all preceding documents. ``ids`` contains little-endian
    unsigned 32-bit integers. Each task holds one block in memory at a time.
    """
    uri = filesystem.qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(uri, entry["file"]) as stream:
                for doc_ids, offsets, token_ids in TokenFile(stream).blocks():
                    starts = entry["start"] + offsets[:-1]
                    yield doc_ids, starts, np.diff(offsets), to_binary_array(
                        token_ids, offsets - offsets[0]
                    )

    manifest = spark.read.parquet(filesystem.join(directory, MANIFEST))
    entries = manifest.select("file", "start").repartition(max(1, manifest.count()))
    return map_partitions(
        entries, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def fetch_document(spark: SparkSession, directory: str, doc_id: int) -> np.ndarray:
    """Return one document's token ids, reading only the byte range that contains them."""
    manifest = spark.read.parquet(filesystem.join(directory, MANIFEST))
    entry = manifest.where(f"{doc_id:d} BETWEEN first_doc_id AND last_doc_id").first()
    if entry is None:
        raise KeyError(doc_id)
    with _open_input_file(
        filesystem.qualify_path(spark, directory), entry["file"]
    ) as stream:
        return TokenFile(stream).document(doc_id)


def _open_input_file(directory_uri: str, filename: str) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(directory_uri)
    return fs.open_input_file(f"{root}/{filename}")
