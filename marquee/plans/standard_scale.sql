WITH l AS (SELECT DISTINCT * FROM movies),
n AS (SELECT *, try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS rt, try_cast(trunc(numVotes) AS INTEGER) AS v,
             starts_with(source_file, 'train-') AS is_train FROM l),
mn AS (SELECT min(v) AS m FROM n WHERE is_train),
f AS (SELECT n.*, coalesce(v, mn.m) AS vf FROM n, mn),
st AS (SELECT avg(vf) AS mu, stddev_samp(vf) AS sd FROM f WHERE is_train),
sc AS (SELECT f.*, CASE WHEN st.sd IS NULL OR st.sd = 0 THEN 0.0 ELSE (vf - st.mu) / st.sd END AS scaled FROM f, st)
SELECT tconst, source_file, _c0, scaled FROM sc
