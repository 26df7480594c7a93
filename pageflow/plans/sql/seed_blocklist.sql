-- The blocklist table after seeding it twice from the same source.
SELECT domain, page FROM blocklist
