"""Write pages as WARC archives with an index, and read chosen records back by byte range."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table
from stratalog.session import new_output_dir

#: Payloads below this many bytes are stored again instead of referring to an earlier record.
MIN_REVISIT_BYTES = 100

#: Byte ranges closer than this are read in one request.
MAX_GAP = 64 << 10

#: Bytes of one request; longer runs of records take several.
MAX_REQUEST = 8 << 20

#: Header fields of a revisit record beside those of the WARC standard.
REFERS_TO_PAGE, PAYLOAD_BYTES = "X-Refers-To-Page", "X-Payload-Length"

INDEX = ("page_id long, url string, file string, offset long, length long, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long")
RECORD = ("page_id long, record_type string, url string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to long")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of a Spark schema."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind)
                                       in zip(zip(*rows, strict=True), fields, strict=True)],
                                      names=[name for name, _ in fields])


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{url or ""}:{digest}')}>"


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None,
            refers_to_url: str | None) -> bytes:
    """One gzip member holding one WARC/1.1 record; a revisit has no payload of its own.

    A revisit's header names the record that has the payload, its page and the payload's size.
    """
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id, url, digest)}", "WARC-Date: 1970-01-01T00:00:00Z",
             # A line break would end the header line, so it is percent-encoded.
             "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"),
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: text/html; charset=utf-8"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to, refers_to_url, digest)}",
                  f"{REFERS_TO_PAGE}: {refers_to}", f"{PAYLOAD_BYTES}: {len(payload)}"]
    lines += [f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a gzip member written by :func:`write_archives`."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archives(pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write one WARC record for every row of ``pages`` (``page_id, url, html``), and return the index.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes, the one with the smallest ``page_id`` is stored; the
    others become revisit records that refer to it. Every task attempt writes an archive
    of its own name under ``out_dir`` (by default a new shared folder), and the index
    names only the archives of tasks that succeeded.

    The index has one row a record: ``page_id, url, file, offset, length`` (the record's
    gzip member), ``payload_bytes, payload_digest`` (SHA-256, both of the full payload),
    ``record_type`` and ``refers_to``. Rows with a null id are stored whole, and so are
    repeated rows of the id that others refer to. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    out_dir = out_dir or new_output_dir(spark, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    first = (marked.where(F.octet_length(F.coalesce("html", F.lit(""))) >= MIN_REVISIT_BYTES)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"),
                                            F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
                                            .alias("record"))
             .where("first < last").select("payload_digest", "first", F.col("record.url").alias("first_url")))
    planned = marked.join(first, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", F.when(F.col("page_id") > F.col("first"), F.col("first"))
        .alias("refers_to"), F.col("first_url").alias("refers_to_url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        name, offset, sink = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if sink is None:
                    store.create_dir(folder, recursive=True)
                    sink = store.open_output_stream(f"{folder}/{name}", compression=None)
                data, refers_to = (row["html"] or "").encode(), row["refers_to"]
                record = _record(row["page_id"], row["url"] or "", data, row["payload_digest"], refers_to,
                                 row["refers_to_url"])
                sink.write(record)
                rows.append((row["page_id"], row["url"], name, offset, len(record), len(data), row["payload_digest"],
                             "response" if refers_to is None else "revisit", refers_to))
                offset += len(record)
            if rows:
                yield _batch(rows, INDEX)
        if sink is not None:
            sink.close()

    index = work_table(planned.mapInArrow(write, INDEX), "warc-index")
    return index.withColumn("file", F.concat(F.lit(out_dir + "/"), "file"))


def _requests(rows: list[dict]) -> Iterator[list[dict]]:
    """Rows sorted by offset, in runs that one request reads."""
    run: list[dict] = []
    for row in rows:
        if run and (row["offset"] - (run[-1]["offset"] + run[-1]["length"]) > MAX_GAP
                    or row["offset"] + row["length"] - run[0]["offset"] > MAX_REQUEST):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records of ``selected`` index rows and return what the archives hold.

    Rows are sorted by archive and offset, and neighbouring byte ranges become one
    request, so a few records cost a few short reads and a whole archive is read in
    order. Returns ``page_id, record_type, url, payload, payload_bytes,
    payload_digest, refers_to``. All but the id come from the record. A revisit holds no
    payload: it is null here, and its header has its size and the page whose record has it.
    Raises ``ValueError`` if a response doesn't match its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files: dict[str, list[dict]] = {}
            for row in batch.to_pylist():
                files.setdefault(row["file"], []).append(row)
            for file, rows in files.items():
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    for run in _requests(rows):
                        start = run[0]["offset"]
                        data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                        found = []
                        for row in run:
                            at = row["offset"] - start
                            fields, payload = parse_record(data[at:at + row["length"]])
                            digest, kind = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"]
                            if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"{file} at {row['offset']}: the payload doesn't match its digest")
                            found.append((row["page_id"], kind, fields["WARC-Target-URI"],
                                          payload if kind == "response" else None,
                                          len(payload) if kind == "response" else int(fields[PAYLOAD_BYTES]), digest,
                                          None if kind == "response" else int(fields[REFERS_TO_PAGE])))
                        yield _batch(found, RECORD)

    # Index rows are small, but what they point to isn't: a given number of tasks is never merged.
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = (selected.select("page_id", "file", "offset", "length")
                .repartition(tasks, "file").sortWithinPartitions("file", "offset"))
    return in_order.mapInArrow(read, RECORD)
