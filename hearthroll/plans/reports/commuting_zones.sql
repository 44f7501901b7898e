WITH RECURSIVE strong AS (
    SELECT home, workplace FROM workers GROUP BY home, workplace
    QUALIFY 100 * count(*) >= 15 * sum(count(*)) OVER (PARTITION BY home)
), links AS (SELECT home AS a, workplace AS b FROM strong UNION SELECT workplace, home FROM strong),
reached AS (
    SELECT comuna, comuna AS other FROM (SELECT home AS comuna FROM workers UNION SELECT workplace FROM workers)
    UNION SELECT comuna, b FROM reached JOIN links ON a = other
), zones AS (SELECT comuna, min(other) AS zona, count(*)::INT AS n_comunas FROM reached GROUP BY comuna),
labour AS (
    SELECT h.zona, count(*) AS n, avg((w.zona = h.zona)::INT) AS share
    FROM workers JOIN zones h ON h.comuna = home JOIN zones w ON w.comuna = workplace GROUP BY h.zona
)
SELECT zones.*, coalesce(n, 0) AS trabajadores, share AS autocontencion FROM zones LEFT JOIN labour USING (zona)
