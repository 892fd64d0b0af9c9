"""Web archives: write pages as WARC records, read them back, and order all captures by URL.

Every archive yields a run of index entries that is sorted on its own. The runs are cut at common
keys, and each range of keys is merged from all runs with a loser tree, so the ranges one after the
other hold the history of every URL in order.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costlake.session import ship_package, snapshot_path, write_snapshot
from costlake.sources.tables import read_table

#: Payloads of at least so many bytes are stored once; later captures refer to them.
REVISIT_BYTES = 0
#: Index entries that one range of the merge holds, and entries looked at to place the cuts.
RANGE_ENTRIES, CUT_SAMPLE = 100_000, 20_000
_READ_BYTES = 1 << 20

ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, archive string, offset long, length long")


def url_key(url: str) -> str:
    """A URL with its host turned round, so that pages of one domain sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL by its form
        return url.strip().lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def record(page: int | None, url: str, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record. A revisit keeps the HTTP header of the response but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    revisit = [] if refers_to is None else [
        f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    # Percent signs stay, so that encoded addresses are not encoded again.
    address = quote(url, safe="%/:=&?~#+!$,;'@()*[]|")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}", *revisit,
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The index entry of a record, without its place. A response whose payload does not have the
    digest in its header is an error."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(rest) != size or base64.b32encode(hashlib.sha1(rest).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    number = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    page = lambda name: int(number(name)) if number(name) else None
    return {"url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"], "page_id": page("WARC-Record-ID"),
            "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To")}


def read_records(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of an archive."""
    offset, waiting = 0, b""
    while waiting or (waiting := stream.read(_READ_BYTES)):
        unzip, parts, length = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            waiting = waiting or stream.read(_READ_BYTES)
            if not waiting:
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(unzip.decompress(waiting))
            length += len(waiting) - len(unzip.unused_data)
            waiting = unzip.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for pages with equal payloads, the largest ``page_id`` among the others. Pages are
    compared by digest alone, and only the small columns move."""
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(F.col("size") >= REVISIT_BYTES)
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to")).checkpoint()
    revisits = digests.join(newest, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, captured_at: F.Column | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files and return their names.

    Each task writes one archive under a new name, so a repeated task cannot spoil the file of another.
    Null addresses and pages count as empty, and repeated rows are written again. Pages that share an id are
    compared by content like all others. Pages without an id are written in full, and nothing refers to them.
    ``captured_at`` defaults to the time of the run.
    """
    ship_package(pages.sparkSession)
    date = F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"), date.alias("date"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                _write(out, batch)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["archive"])
    return write_snapshot(with_revisits(rows).select("page_id", "url", "date", "html", "refers_to").mapInArrow(work, "archive string"), f"{folder}/names")


def _write(out, batch: pa.RecordBatch) -> None:
    for page, url, date, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
        pack = zlib.compressobj(4, wbits=31)
        out.write(pack.compress(record(page, url, date, html.encode(), refers_to)) + pack.flush())


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every archive back and write its index entries as one run, sorted by URL key, time and page."""
    ship_package(archives.sparkSession)
    schema = StructType.fromDDL(ENTRY)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_stream(path, compression=None) as stream:
                entries = [read_record(data) | {"archive": archive, "offset": offset, "length": length}
                           for offset, length, data in read_records(stream)]
            entries.sort(key=_order)
            for i in range(0, len(entries), 10_000):
                yield pa.RecordBatch.from_pylist(entries[i:i + 10_000], _ARROW)
    return write_snapshot(archives.repartition(max(1, archives.count()), "archive").mapInArrow(work, schema), folder)


_ARROW = pa.schema([(name, {"string": pa.string(), "long": pa.int64()}[kind]) for name, kind in (c.split() for c in ENTRY.split(", "))])


def _order(entry: dict) -> tuple:
    return _key(entry["url_key"], entry["captured_at"], entry["page_id"])


def _key(url: str, captured_at: str, page: int | None) -> tuple:
    """Entries without a page come first, as Spark sorts them."""
    return url, captured_at, -(1 << 63) if page is None else page


def merge_sorted(runs: list[Iterator]) -> Iterator:
    """Merge sorted iterators of (key, value) with a loser tree: each inner node keeps the run that lost
    there, so the next value costs one comparison for each level."""
    count = len(runs)
    heads = [next(run, None) for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a][0], a) < (heads[b][0], b))
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs of ``index_archives`` into capture histories ordered over all partitions.

    The cuts between ranges come from a bounded sample of the keys and only balance the work. A key
    includes time and page, so one URL with many captures can span several ranges.
    """
    ship_package(runs.sparkSession)
    key = ["url_key", "captured_at", "page_id"]
    count = runs.count()
    ranges = max(1, -(-count // RANGE_ENTRIES), int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # About CUT_SAMPLE keys leave the tasks, however many there are.
    chosen = F.pmod(F.xxhash64("archive", "offset"), F.lit(max(1, count // CUT_SAMPLE))) == 0
    sample = sorted(_key(*r) for r in runs.where(chosen).select(*key).collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right
        for batch in batches:
            keys = list(map(_key, *(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in key)))
            names = batch.column(batch.schema.get_field_index("archive")).to_pylist()
            places = [bisect_right(cuts, k) for k in keys]
            edges = [i for i in range(len(keys)) if not i or (places[i], names[i]) != (places[i - 1], names[i - 1])] + [len(keys)]
            blocks = [_packed(batch.slice(a, b - a)) for a, b in zip(edges, edges[1:])]
            starts = edges[:-1]
            yield pa.RecordBatch.from_arrays([
                pa.array([places[i] for i in starts], pa.int32()), pa.array([names[i] for i in starts], pa.string()),
                pa.array(blocks, pa.binary()), *(pa.array([keys[i][k] for i in starts]) for k in range(3))],
                names=["range", "run", "block", *key])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, blocks = None, {}
        for batch in batches:
            for where, run, block in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
                if where != place:
                    yield from _merged(blocks)
                    place, blocks = where, {}
                blocks.setdefault(run, []).append(block)
        yield from _merged(blocks)

    parts = runs.mapInArrow(cut, "range int, run string, block binary, url_key string, captured_at string, page_id long")
    dealt = parts.repartitionByRange(len(cuts) + 1, "range").sortWithinPartitions("range", "run", *key)
    return dealt.mapInArrow(merge, ENTRY)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _merged(blocks: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
    def entries(run: list[bytes]) -> Iterator[tuple]:
        for block in run:
            for entry in pa.ipc.open_stream(block).read_all().to_pylist():
                yield _order(entry), entry

    ready = []
    for _, entry in merge_sorted([entries(run) for run in blocks.values()]):
        ready.append(entry)
        if len(ready) == 10_000:
            yield pa.RecordBatch.from_pylist(ready, _ARROW)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, _ARROW)


def capture_histories(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every capture in the order of the merged index."""
    folder = snapshot_path(spark, "archives")
    archives = write_archives(read_table(spark, root, "pages"), folder)
    history = merge_runs(index_archives(archives, f"{folder}/runs"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length")
