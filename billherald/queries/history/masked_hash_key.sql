-- The made-up hashing key, filled to a block and masked for the inner and the outer hash of HMAC.
SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_key,
    unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_key
FROM (SELECT place, greatest(unicode(substr('test-secret', place, 1)), 0) AS byte FROM range(1, 65) places(place))
