-- catalog_merge_rejects: reference result, appended to the commission chain.
WITH rej AS (SELECT o.* FROM ordered o JOIN walk w ON w.k = o.k WHERE NOT w.kept), kx AS (SELECT unnest(aliases) AS alias, source AS b_source, src_rank AS b_rank, path AS b_path, row_no AS b_row FROM merged), rx AS (SELECT unnest(aliases) AS alias, source, src_rank, path, row_no, client, seller FROM rej), pairs AS (SELECT rx.*, kx.b_source, kx.b_rank, kx.b_path, kx.b_row, row_number() OVER (PARTITION BY rx.source, rx.path, rx.row_no ORDER BY kx.b_rank, kx.b_path, kx.b_row, rx.alias) AS rn FROM rx JOIN kx ON kx.alias = rx.alias WHERE kx.b_rank < rx.src_rank OR (kx.b_rank = rx.src_rank AND (kx.b_path < rx.path OR (kx.b_path = rx.path AND kx.b_row < rx.row_no)))) SELECT source, path, row_no, client, seller, b_source AS blocked_by_source, b_path AS blocked_by_path, b_row AS blocked_by_row_no, alias AS shared_alias FROM pairs WHERE rn = 1
