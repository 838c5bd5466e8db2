SELECT * FROM fetches
