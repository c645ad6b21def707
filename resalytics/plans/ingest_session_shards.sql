-- One row per distinct hit of every session shard, with the fields used downstream.
SELECT DISTINCT
    s.fullVisitorId, s.visitId, s.visitStartTime, s.date, s.table_suffix,
    s.totals.pageviews AS pageviews,
    h.hitNumber, h.type,
    h.page.pagePathLevel1 AS page_path,
    h.contentGroup.contentGroup5 AS content_group,
    h.eventInfo.eventAction AS event_action,
    h.transaction.transactionId AS transaction_id,
    CAST(coalesce(len(h.experiment), 0) AS INTEGER) AS n_experiments
FROM sessions s, unnest(s.hits) AS u(h)
