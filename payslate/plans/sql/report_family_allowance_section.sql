SELECT bpronro, ternro, cliqnro, codmovper, renta_imp, reg_pre, tiptrabajador, diastrab, tramoasigfam, numcargassim,
       numcargasmat, numcargasinv, asigfam, asigfamretro, reintcarfam
FROM declaration
