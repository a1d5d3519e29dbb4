-- Defaults of every distinct Content and PinLocation version.
SELECT DISTINCT ref_collection AS collection, CAST(ref_id AS BIGINT) AS id, ts, COALESCE(data_dagSize, 0) AS dag_size,
       CAST(NULL AS VARCHAR) AS peer_id, CAST(NULL AS VARCHAR) AS peer_name
FROM content_docs
UNION ALL
SELECT DISTINCT ref_collection, CAST(ref_id AS BIGINT), ts, CAST(NULL AS BIGINT), COALESCE(data_peerId, ''), COALESCE(data_peerName, '')
FROM pin_location_docs
