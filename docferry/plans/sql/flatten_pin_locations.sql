-- PinLocation snapshot flattened; absent peer id or name becomes ''.
SELECT CAST(ref_id AS BIGINT) AS id, COALESCE(data_peerId, '') AS peer_id, COALESCE(data_peerName, '') AS peer_name,
       data_region AS region
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_location_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s
