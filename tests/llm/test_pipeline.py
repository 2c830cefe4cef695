"""The corpus pipeline from documents to packed sequences."""

from collections import defaultdict

import corpus_pipeline
from folders import data_dir
from shoplens.llm import jaccard, tables


def test_stages_keep_one_copy_of_good_documents_and_pack_them_whole(spark):
    folder = data_dir("sf0.001")
    given = docs = tables.documents(spark, folder)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == given.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    quality, lines, copies = kept.values()
    assert copies <= lines == quality < {r.doc_id for r in given.select("doc_id").collect()}
    groups = jaccard.similar_documents(docs).collect()
    assert {r.component for r in groups} == copies and len(groups) == len(copies)
    pieces, filled = defaultdict(list), defaultdict(int)
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        filled[r.sequence_id] += r.length
    assert set(pieces) == copies and max(filled.values()) <= 1024
    for own in pieces.values():
        at = 0
        for start, length, _ in sorted(own):
            assert start == at
            at += length
        assert at == own[0][2]
