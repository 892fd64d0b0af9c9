"""Pack tokenised documents into training sequences of fixed length with little room left over.

Texts are encoded in batches; only the lengths of their pieces move on. Pieces are dealt into groups
of bounded size and packed best fit, longest first, inside each group. Nearly all of the resulting
bins are final. The emptiest bins of each group become items of the next round, where the
groups merge into fewer, until one group is left.

After best fit, at most one bin of a group is half empty: two would have been put together. So a
round brings one small bin per group that may still fit somewhere, and keeping ``CARRIED`` of the
emptiest bins gives each of them the room that all bins of the group could offer.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, if_small, lists
from costlake.llm.pieces import spread
from costlake.llm.stretches import BYTE_FILE, ByteTokenizer, split_stretches, tokenizer_path
from costlake.session import ship_package, snapshot_path, write_snapshot
from costlake.sources.tables import read_table

#: Tokens of a sequence, and the id that ends each document.
SEQUENCE, END_ID = 1024, 2
#: Pieces that one group packs, groups that merge in a round, and bins that a group hands on.
GROUP, MERGED, CARRIED = 20_000, 8, 64
#: Text that is encoded at once. More shares more words but takes more memory.
BATCH_BYTES = 3 << 20

PIECES = T.StructType([T.StructField("length", T.ArrayType(T.IntegerType())), T.StructField("ids_crc32", T.ArrayType(T.LongType()))])


def token_pieces(documents: DataFrame, tokenizer: ByteTokenizer, size: int = SEQUENCE, end_id: int = END_ID,
                 text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode each text, add ``end_id`` and cut what is longer than ``size`` into pieces of that size; the
    first piece takes the rest. Returns ``kept`` and ``found``: the ``length`` and ``ids_crc32`` of each piece.
    A null text counts as empty and gives one piece, the end id."""
    def prepare():
        def find(texts: pa.Array) -> list[pa.Array]:
            texts = texts.cast(pa.large_string()).fill_null("")
            special = np.zeros(len(texts), bool)
            for token in tokenizer.special:
                special |= pa.compute.match_substring(texts, token).to_numpy(zero_copy_only=False)
            parts = split_stretches(texts)
            ids, count = tokenizer.encode_stretches(parts)
            begin = np.cumsum(count) - count
            lengths, sums, pieces = [], [], np.zeros(len(texts), np.int64)
            for row in range(len(texts)):
                if special[row]:
                    own = np.array(tokenizer.encode(texts[row].as_py(), special=True), np.uint32)
                else:
                    which = parts.which[parts.first[row]:parts.first[row + 1]]
                    own = ids[spread(begin[which], count[which])].astype(np.uint32)
                own = np.append(own, np.uint32(end_id))
                cuts = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                pieces[row] = len(cuts) - 1
                lengths += np.diff(cuts).tolist()
                sums += [zlib.crc32(own[a:b].astype("<u4").tobytes()) for a, b in zip(cuts, cuts[1:])]
            return [lists(pa.array(lengths, pa.int32()), pieces), lists(pa.array(sums, pa.int64()), pieces)]
        return find
    return annotate(documents, [documents[text]], PIECES, prepare, keep, BATCH_BYTES)


def best_fit(length: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, taken longest first, each put where it leaves the least room."""
    bins, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]  # open bins by the room they have
    rooms = count = 0  # bit r of rooms: there is a bin with room r
    for i in np.argsort(-length, kind="stable").tolist():
        need = int(length[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = size, count, count + 1
        bins[i], offset[i] = chosen, size - room
        if room > need:
            with_room[room - need].append(chosen)
            rooms |= 1 << (room - need)
    return bins, offset


def handed_on(fill: np.ndarray, carried: int = CARRIED) -> np.ndarray:
    """The emptiest bins, at most ``carried`` of them and no full ones."""
    emptiest = np.argsort(fill, kind="stable")[:carried]
    return emptiest[fill[emptiest] < SEQUENCE]


def pack(items: DataFrame, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a ``length`` of at most ``SEQUENCE``.

    ``items`` must be read from Parquet: the place of a row in its file decides its group. Equal rows are
    items of their own.
    """
    spark = items.sparkSession
    ship_package(spark)
    count = items.count()
    groups = max(1, -(-count // group))
    names = items.columns
    schema = T.StructType([*items.schema, T.StructField("bin", T.LongType()), T.StructField("at", T.LongType()), T.StructField("fill", T.LongType())])

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        length = table.column("length").to_numpy().astype(np.int64)
        bins, offset = best_fit(length)
        fill = np.bincount(bins, weights=length).astype(np.int64)
        # The emptiest bins show their fill at their first item; those go on to the next round.
        shown = np.full(len(length), -1, np.int64)
        chosen = np.isin(bins, handed_on(fill)) & (offset == 0)
        shown[chosen] = fill[bins[chosen]]
        number = (key[0].as_py() << 32) + bins
        return table.select(names).append_column("bin", pa.array(number)).append_column("at", pa.array(offset)).append_column(
            "fill", pa.array(shown, mask=shown < 0))

    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = items.select("*", F.pmod(place, F.lit(groups)).cast("long").alias("_group"))
    packed = write_snapshot(dealt.groupBy("_group").applyInArrow(pack_group, schema), snapshot_path(spark, "packed_pieces"))
    moves = merge_rounds(packed.where("fill is not null").select("bin", "fill"), groups)
    joined = packed.join(if_small(moves), "bin", "left")
    return joined.select(*names, F.coalesce("into", "bin").alias("sequence_id"), (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"))


def merge_rounds(bins: DataFrame, groups: int) -> DataFrame:
    """Pack the bins that the groups handed on. Returns those that moved: ``bin``, the bin ``into`` which it went
    and the ``shift`` of its content there."""
    members = F.array(F.struct(F.col("bin"), F.lit(0).cast("long").alias("shift")))
    level = bins.select(F.shiftright("bin", 32).alias("node"), F.col("bin").alias("into"), "fill", members.alias("members"), F.lit(False).alias("final"))
    schema = level.schema

    def merge(table: pa.Table) -> pa.Table:
        fill = table.column("fill").to_numpy()
        target, offset = best_fit(fill)
        total = np.bincount(target, weights=fill).astype(np.int64)
        open_ = set(handed_on(total).tolist())
        rows: dict[int, dict] = {}
        for i in np.lexsort((offset, target)).tolist():
            row, at = table.slice(i, 1).to_pylist()[0], int(offset[i])
            bin_ = rows.setdefault(int(target[i]), row | {"fill": int(total[target[i]]), "members": [], "final": int(target[i]) not in open_})
            bin_["members"] += [{"bin": m["bin"], "shift": m["shift"] + at} for m in row["members"]]
        return pa.Table.from_pylist(list(rows.values()), table.schema)

    done = []
    while groups > 1:
        groups = -(-groups // MERGED)
        level = level.where("not final").withColumn("node", F.floor(F.col("node") / MERGED)).groupBy("node").applyInArrow(merge, schema).checkpoint()
        done.append(level.where("final"))
    done.append(level.where("not final"))
    everything = done[0]
    for part in done[1:]:
        everything = everything.unionByName(part)
    return everything.select("into", F.inline("members")).where("bin != into").select("bin", "into", "shift").checkpoint()


def pack_documents(documents: DataFrame, tokenizer: ByteTokenizer, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place: the document's id as ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Null and empty texts are a piece of one token. Rows that repeat an id, or have none, are documents of
    their own. An empty table gives no rows.
    """
    spark = documents.sparkSession
    found = token_pieces(documents.select(F.col(identifier).alias("doc_id"), F.col(text).alias("text")), tokenizer, keep=["doc_id"])
    rows = found.select("kept.doc_id", F.get("found.length", 0).alias("rest"), F.posexplode(F.arrays_zip("found.length", "found.ids_crc32")).alias("piece", "p"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("rest") + (F.col("piece") - 1) * SEQUENCE)
    pieces = rows.select("doc_id", "piece", start.cast("long").alias("start"), F.col("p.length").cast("long").alias("length"), "p.ids_crc32")
    return pack(write_snapshot(pieces, snapshot_path(spark, "token_pieces")))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, root, "documents"), ByteTokenizer(tokenizer_path(BYTE_FILE)))
