-- The replies to classify, unless others take their place.
SELECT * FROM reply_log
