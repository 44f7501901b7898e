SELECT p.id_revision AS revision_persona, v.id_revision AS revision_vivienda, p.id_vivienda,
       floor((epoch_us(p.emitida) - epoch_us(v.emitida)) / 1000000)::BIGINT AS segundos
FROM person_revisions p LEFT JOIN dwelling_revisions v
  ON v.id_vivienda = p.id_vivienda AND abs(epoch_us(p.emitida) - epoch_us(v.emitida)) <= 3600000000
