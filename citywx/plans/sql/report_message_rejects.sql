SELECT "partition", "offset", value, reason FROM message_classified WHERE reason IS NOT NULL
