"""Document, crawl, index-maintenance and text-index jobs against reference SQL."""

from __future__ import annotations

import pytest

from docsift.plans import documents as D
from docsift.plans import maintenance as M
from docsift.plans import prompting as P
from docsift.plans import reviews as R
from docsift.plans import search as S
from docsift.plans import web as W
from tests.support import assert_same_bag

CASES = [
    (D.explode_pages, D.EXPLODE_PAGES_SQL),
    (D.url_file_names, D.URL_FILE_NAMES_SQL),
    (W.fetch_pages, W.FETCH_PAGES_SQL),
    (M.sync_index_batch, M.SYNC_INDEX_BATCH_SQL),
    (M.table_changes, M.TABLE_CHANGES_SQL),
    (M.dedupe_chunk_rows, M.DEDUPE_CHUNK_ROWS_SQL),
    (M.union_chunk_batches, M.UNION_CHUNK_BATCHES_SQL),
    (M.append_table_once, M.APPEND_TABLE_ONCE_SQL),
    (S.embed_chunks, S.EMBED_CHUNKS_SQL),
    (S.index_text_column, S.INDEX_TEXT_COLUMN_SQL),
    (S.embed_queries, S.EMBED_QUERIES_SQL),
    (S.search_by_text, S.SEARCH_BY_TEXT_SQL),
    (S.search_by_text_filtered, S.SEARCH_BY_TEXT_FILTERED_SQL),
    (S.hits_to_documents, S.HITS_TO_DOCUMENTS_SQL),
    (S.rerank_passages, S.RERANK_PASSAGES_SQL),
    (S.retrieve_and_rerank, S.RETRIEVE_AND_RERANK_SQL),
    (S.retrieve_documents, S.RETRIEVE_DOCUMENTS_SQL),
    (P.render_prompt, P.RENDER_PROMPT_SQL),
    (P.assemble_context, P.ASSEMBLE_CONTEXT_SQL),
    (R.generate_response, R.GENERATE_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_bag(job(spark, tables), tables, sql, digits=5)
